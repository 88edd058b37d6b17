"""DataFrame-to-DataFrame building blocks: parsers, sinks, ledgers, links and routing."""
