"""Find leaked secrets: candidate strings by pattern, false alarms removed by a random forest.

A candidate is taken from one white-space-delimited word. It is a value of any length that is
assigned to a credential's name, or a run of at least ``SHORTEST`` key characters that has a digit in
it or starts like an issued key. Its features are its length, how often its characters change class
and how varied they are, how much of it common words cover, whether it stands in a path, address
or file name, and what its neighbouring words say.

The forest is trained on labelled findings. Give your own (``labels``) where a team has reviewed
findings; otherwise ``likely_findings`` labels those whose format speaks for itself. A few made-up
examples (``EXAMPLES``) are always among them, so that even a small or one-sided corpus yields a forest
that knows both kinds. It is trained on as many findings of each format as there is room for, not on
what the corpus has most of.

Only a review or an issuer's own format proves a secret, and is reported whatever the forest says. A value
assigned to a credential's name is evidence, not proof: it may be a placeholder, a type or a piece of
code, and the forest decides.

Only built-in expressions and Spark ML run on the texts. Null and empty texts hold no secrets. A
secret that occurs twice is reported twice. Secrets are reported by SHA-256 and masked, so that
a report doesn't leak them again.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeshelf.session import cut_lineage

SHORTEST = 12
CANDIDATE = rf"[A-Za-z0-9+/_-]{{{SHORTEST},}}"
CREDENTIAL_NAME = r"(?i)(?:pass(?:word|wd)?|pwd|secret|token|api[_-]?key|access[_-]?key|auth|credential)"
ISSUED_KEYS = {
    "AWS": r"A[KS]IA[0-9A-Z]{16}",
    "GitHub": r"gh[pousr]_[A-Za-z0-9]{36,}",
    "GitLab": r"glpat-[\w-]{20,}",
    "Slack": r"xox[abprs]-[\w-]{10,}",
    "Google": r"AIza[\w-]{35}",
    "Stripe": r"[sr]k_live_\w{16,}",
}
ISSUED_KEY = f"^(?:{'|'.join(ISSUED_KEYS.values())})$"
NUMBER = "^[0-9+/_-]+$"
LIKELY = "[0-9]|A[KS]IA[A-Z]{16}|gh[pousr]_|glpat-|xox[abprs]-|AIza|[sr]k_live_"
# Put before each value that is assigned to a credential's name; a code point reserved for internal use.
MARK = "\ufdd0"
ASSIGNMENT = rf"""({CREDENTIAL_NAME}["']?\s*[:=]+\s*)(?=\S)"""
# A quoted value ends at its quote, any other at a separator and without the sentence's last mark.
VALUE = rf"""(?>(?<=")[^\s"{MARK}]+|(?<=')[^\s'{MARK}]+|(?![:="'])[^\s"'&,;<>(){{}}\[\]{MARK}]*[^\s"'&,;<>(){{}}\[\].:?{MARK}])(?!{MARK})"""
FEATURES = ["length", "transitions", "variety", "digits", "upper", "covered", "in_path", "named", "assigned", "placeholder", "code"]

# What stands for a value in documentation and schemas, or names a type, an encoding or a scheme. So do
# texts in angle brackets, braces or per cent signs.
PLACEHOLDERS = [
    "string", "str", "text", "int", "integer", "number", "bool", "boolean", "object", "array", "char", "varchar", "bytes", "base64", "json", "yaml",
    "required", "optional", "mandatory", "default", "none", "null", "nil", "undefined", "true", "false", "yes", "no", "empty", "hidden", "redacted", "masked",
    "changeme", "change-me", "change_me", "replaceme", "placeholder", "example", "sample", "dummy", "foo", "bar", "todo", "tbd",
    "password", "passwd", "secret", "token", "credential", "credentials", "key", "value", "field", "input", "header", "cookie", "env",
    "oauth", "oauth1", "oauth2", "basic", "bearer", "digest", "jwt", "saml", "ldap", "kerberos", "utf8", "utf-8", "utf16", "utf-16", "ascii", "sha1", "sha256", "md5",
]
PLACEHOLDER = rf"(?i)^(?:{'|'.join(PLACEHOLDERS)}|(?:your|my|some|the|insert|enter|example|test)[-_].*|(.)\1+|<.*>|\$?\{{.*\}}|%.*%)$"
NAME_IN_CODE = r"^\$?[A-Za-z_]\w*(?:(?:\.|::|->)[A-Za-z_]\w*)+$"

# Made-up findings that the forest always learns from, as (text, whether it holds a secret).
EXAMPLES = [
    (f"{name}{value}", is_secret)
    for is_secret, values in {
        True: [
            '"k3pt-Quiet"', "sunflower9", '"blue-kettle-sings"', "Tr1cky&Long", '"opal"', "m0on", '"xyz"', '"9c1185a5c5e9fc54612808977ee8f548b2258d31"',
            "e2fc714c4727ee9395", "'q#7Lp!z'", "Zx81kkPq0aV", '"fiddlesticks"', "r2d2", '"7h3 "', "a1b2c3d4e5f60718293a",
        ],
        False: [
            '"string"', "required", '"changeme"', "oauth2", "utf8", 'os.environ["K1"]', "get_key2()", "config.auth.token1", "read_secret(path3)", '"your-token-here1"',
            '"none"', "settings.KEY2", "'xxxx'", "load(f1)", '"example"',
        ],
    }.items()
    for value in values
    for name in ("password = ", "token: ", "my_api_key=")
] + [(text, False) for text in (
    "call 40418949746012 today", "mail person.12345@mail8.example.com", "see https://a.example/files/report-2024-final7.html", "on host 192.168.100.200",
    "commit 9c1185a5c5e9fc54612808977ee8f548b2258d31", "release-2024-10-01-build7", "file backup_20240131_full.tar.gz",
)]
# Copies of each example in the training sample.
EXAMPLE_WEIGHT = 20


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, position`` (of the word), ``word, before`` (the two words before), ``candidate``, and
    whether it is ``assigned`` to a credential's name and ``quoted`` there."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), ASSIGNMENT, f"$1{MARK}")
    words = docs.select("doc_id", F.split(text, r"[\x20\x09-\x0D]+").alias("words"))
    # Cheap tests first: most words are short or have no digit.
    spots = F.transform("words", lambda w, i: F.when(w.contains(MARK) | ((F.length(w) >= SHORTEST) & w.rlike(LIKELY) & w.rlike(CANDIDATE)), i))
    found = words.withColumn("spots", F.array_compact(spots)).filter(F.size("spots") > 0).withColumn("position", F.explode("spots"))
    before = F.array_join(F.slice("words", F.greatest(F.col("position") - 1, F.lit(1)), F.least(F.col("position"), F.lit(2))), " ")
    found = found.select("doc_id", "position", F.get("words", "position").alias("word"), F.replace(before, F.lit(MARK), F.lit("")).alias("before"))
    parts = found.withColumn("part", F.explode(F.regexp_extract_all("word", F.lit(f"""{MARK}["']?{VALUE}|{CANDIDATE}"""), F.lit(0))))
    parts = parts.select(
        "doc_id", "position", F.replace("word", F.lit(MARK), F.lit("")).alias("word"), "before",
        F.regexp_replace("part", f"""^{MARK}["']?""", "").alias("candidate"),
        F.col("part").startswith(MARK).alias("assigned"),
        F.col("part").rlike(f"""^{MARK}["']""").alias("quoted"),
    )
    return parts.filter(F.when(F.col("assigned"), F.col("candidate").rlike(r"[\p{L}0-9]")).otherwise(F.col("candidate").rlike(LIKELY)))


def common_words(docs: DataFrame, most: int = 300) -> list[str]:
    """The commonest words of five or more letters, as a dictionary of the corpus."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).filter(F.length("word") >= 5)
    return [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect()]


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    c, size = F.col("candidate"), F.length("candidate")
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    uncovered = F.regexp_replace(F.lower(c), "|".join(sorted(dictionary, key=len, reverse=True)), "") if dictionary else c
    lead = F.concat_ws(" ", "before", F.expr("substring(word, 1, instr(word, candidate) - 1)"))
    return found.withColumns({
        "length": size.cast("double"),
        "transitions": F.length(classes) / size,
        "variety": F.size(F.array_distinct(F.split(c, ""))) / size,
        "digits": F.length(F.regexp_replace(c, "[^0-9]", "")) / size,
        "upper": F.length(F.regexp_replace(c, "[^A-Z]", "")) / size,
        "covered": 1 - F.length(uncovered) / size,
        "in_path": F.col("word").rlike(r"://|@|\w/\w+/|\.[a-z]{2,4}\b").cast("double"),
        "named": (F.col("assigned") | lead.rlike(CREDENTIAL_NAME)).cast("double"),
        "assigned": F.col("assigned").cast("double"),
        "placeholder": c.rlike(PLACEHOLDER).cast("double"),
        # A call, an index or a dotted name, unless quoted.
        "code": (~F.col("quoted") & (c.rlike(NAME_IN_CODE) | F.expr("substring(word, instr(word, candidate) + length(candidate), 1) IN ('(', '[')"))).cast("double"),
    })


def likely_findings(found: DataFrame) -> Column:
    """1 for findings whose format speaks for a secret, 0 for those where it speaks against one, else null."""
    c = F.col("candidate")
    value = (found["assigned"] == 1) & c.rlike(r"\p{L}")
    stand_in = (found["placeholder"] == 1) | (found["code"] == 1)
    harmless = stand_in | (value & (found["covered"] == 1)) | c.rlike(NUMBER) | F.col("word").rlike(r"@[\w.-]+\.\w|^\d+(?:\.\d+){3}")
    return F.when(c.rlike(ISSUED_KEY) | (value & ~stand_in & (found["quoted"] | c.rlike("[0-9]"))), 1).when(harmless, 0)


def finding_format(found: DataFrame) -> Column:
    """The key's issuer, or else what kind of string the finding is."""
    c = F.col("candidate")
    issuers = [F.when(c.rlike(f"^{key}$"), issuer) for issuer, key in ISSUED_KEYS.items()]
    return F.coalesce(*issuers, F.when(found["assigned"] == 1, "assigned"), F.when(c.rlike(NUMBER), "number"), F.lit("other"))


def training_sample(labelled: DataFrame, most: int) -> DataFrame:
    """About ``most`` findings with a ``label`` at most, chosen by hash, with an equal share for every
    label and format."""
    known = labelled.filter("label IS NOT NULL").withColumn("format", finding_format(labelled))
    groups = known.groupBy("label", "format").count().collect()
    drawn, chosen = F.pmod(F.xxhash64("candidate", "doc_id", "position"), F.lit(1 << 40)), F.lit(False)
    for g in groups:
        bound = int((1 << 40) * min(1, most / len(groups) / g["count"]))
        chosen |= (F.col("label") == g.label) & (F.col("format") == g.format) & (drawn < bound)
    return known.filter(chosen)


def example_findings(spark: SparkSession, dictionary: list[str]) -> DataFrame:
    """``EXAMPLES`` with their features and ``label``, each ``EXAMPLE_WEIGHT`` times."""
    rows = F.inline(F.array(*[F.struct(F.lit(n).alias("doc_id"), F.lit(text).alias("text"), F.lit(int(label)).alias("label")) for n, (text, label) in enumerate(EXAMPLES)]))
    examples = spark.range(1).select(rows)
    found = with_features(candidates(examples), dictionary).join(examples.select("doc_id", "label"), "doc_id")
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(EXAMPLE_WEIGHT))))


def train_forest(labelled: DataFrame, dictionary: list[str], most: int = 20_000) -> RandomForestClassificationModel:
    """Fit on the ``training_sample`` and the examples."""
    columns = [*FEATURES, "label", "candidate"]
    sample = training_sample(labelled, most).select(columns).union(example_findings(labelled.sparkSession, dictionary).select(columns))
    # The sample is small, and one order of rows makes one forest.
    ordered = sample.repartition(1).sortWithinPartitions("candidate", *FEATURES, "label")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(ordered.select(*FEATURES, F.col("label").cast("double").alias("label")))
    return RandomForestClassifier(numTrees=40, maxDepth=8, featureSubsetStrategy="0.6", seed=17).fit(rows)


def find_secrets(docs: DataFrame, labels: DataFrame | None = None, least: float = 0.5) -> DataFrame:
    """One row per secret: ``doc_id, position, masked, secret_sha256, score``.

    ``labels`` holds reviewed findings as ``secret_sha256`` and ``label`` (1: a secret), which
    decide for themselves."""
    dictionary = common_words(docs)
    found = cut_lineage(with_features(cut_lineage(candidates(docs)), dictionary).withColumn("secret_sha256", F.sha2("candidate", 256)))
    proven = F.when(F.col("candidate").rlike(ISSUED_KEY), 1)
    if labels is None:
        labelled = found.withColumn("label", likely_findings(found))
    else:
        labelled = found.join(labels.groupBy("secret_sha256").agg(F.max("label").alias("label")), "secret_sha256", "left")
        proven = F.coalesce("label", proven)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(labelled)
    scored = train_forest(labelled, dictionary).transform(rows).withColumn("score", F.coalesce(proven.cast("double"), vector_to_array("probability")[1]))
    # A third of a short password at most is shown.
    masked = F.concat(F.left("candidate", F.least(F.lit(4), F.floor(F.length("candidate") / 3).cast("int"))), F.lit("..."), F.length("candidate").cast("string"))
    return scored.filter(F.col("score") >= least).select("doc_id", "position", masked.alias("masked"), "secret_sha256", "score")
