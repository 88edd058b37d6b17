"""DuckDB SQL stating what some jobs return, straight from the input tables.

Used by the tests to check the Spark jobs. Each statement reads the input tables as views
named after them (``release_lines``, ``workbook_files``, ``web_pages``, ``zip_archives``).
``load_date`` is the day of the run in both engines.
"""

from __future__ import annotations

# Characters Python's str.strip() removes, as an RE2 class.
_WS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _code_list_load(root: str, prefix: str, skip_addenda: bool) -> str:
    addenda = "and not contains(name, '_addenda_')" if skip_addenda else ""
    text = "case when l.line_no = f.first_no then regexp_replace(l.line, '^\\x{feff}', '') else l.line end"
    return f"""
with files as (
  select path, regexp_extract(path, '[^/]*$') as name
  from (select distinct path from release_lines)
  where starts_with(path, '{root}')
), taken as (
  select name, max(path) as path from files
  where starts_with(name, '{prefix}') {addenda}
  group by name
), firsts as (
  select path, min(line_no) as first_no from release_lines group by path
)
select {_strip(f"substr({text}, 1, 8)")} as code,
       {_strip(f"substr({text}, 9)")} as description,
       make_date(cast(right(regexp_replace(t.name, '\\.[^.]*$', ''), 4) as integer), 9, 30) as src_file_date,
       t.name as src_file_name,
       current_date as load_date
from release_lines l join taken t on l.path = t.path join firsts f on l.path = f.path
"""


LOAD_ICD10CM = _code_list_load("/landing/icd10cm/", "icd10cm_codes", True)
LOAD_ICD10PCS = _code_list_load("/landing/icd10pcs/", "icd10pcs_codes", False)

LOAD_POA_EXEMPT = """
with files as (
  select path, regexp_extract(path, '[^/]*$') as name
  from (select distinct path from release_lines)
  where starts_with(path, '/landing/icd10cm_poa/')
), taken as (
  select name, max(path) as path from files
  where starts_with(name, 'POAexemptCodes') and contains(name, '.txt')
  group by name
), firsts as (
  select path, min(line_no) as first_no from release_lines group by path
), parts as (
  select t.name, string_split(regexp_replace(l.line, '\\r$', ''), chr(9)) as f
  from release_lines l join taken t on l.path = t.path join firsts x on l.path = x.path
  where l.line_no > x.first_no
)
select f[2] as code, f[3] as description,
       make_date(2000 + cast(right(regexp_replace(name, '\\.[^.]*$', ''), 2) as integer), 9, 30) as src_file_date,
       name as src_file_name, current_date as load_date
from parts
"""

ROUTE_ARCHIVES = """
with named as (select regexp_extract(path, '[^/]*$') as archive_name from zip_archives),
routed as (
  select archive_name, 'icd10cm' as dataset from named
   where regexp_matches(archive_name, '^\\d+-icd-10-cm.+descriptions.+')
      or (regexp_matches(archive_name, '^\\d+-icd-10-cm.+codes.zip') and not contains(archive_name, '-poa-'))
  union select archive_name, 'icd10pcs' from named where regexp_matches(archive_name, '^\\d+-icd-10-pcs.+codes.+')
  union select archive_name, 'hcpcs' from named where regexp_matches(archive_name, '^hcpcs.+')
  union select archive_name, 'ncci_mue' from named where regexp_matches(archive_name, '^ncci.+')
  union select archive_name, 'icd10cm_poa_exempt' from named where regexp_matches(archive_name, '^\\d+-icd-10-cm.+poa-exempt')
  union select archive_name, 'ncci_ptp' from named where regexp_matches(archive_name, '^ptp.+')
)
select archive_name, dataset,
       case when dataset = 'ncci_ptp'
            then string_split(regexp_replace(archive_name, '\\.[^.]*$', ''), '-')[3] end as release_folder
from routed
"""

LATEST_PAGE_FETCHES = """
with ranked as (
  select *, row_number() over (partition by url order by fetched_at desc, page_id desc) as rn,
         count(*) over (partition by url) as fetches
  from web_pages
)
select a.url, a.page_id, a.fetched_at, a.fetches,
       case when b.url is null then null else a.html <> b.html end as changed
from ranked a left join ranked b on a.url = b.url and b.rn = 2
where a.rn = 1
"""

ICD10CM_CODE_PARENTS = f"""
with loaded as ({LOAD_ICD10CM}),
codes as (select distinct src_file_date, code from loaded where code <> ''),
pre as (
  select c.src_file_date, c.code, substr(c.code, 1, k) as prefix, k
  from codes c, range(3, 8) t(k) where k < length(c.code)
),
hits as (
  select p.* from pre p join codes c on c.src_file_date = p.src_file_date and c.code = p.prefix
),
agg as (
  select src_file_date, code, arg_max(prefix, k) as parent, arg_min(prefix, k) as root,
         cast(count(*) as integer) as depth
  from hits group by all
)
select c.src_file_date, c.code, a.parent, coalesce(a.root, c.code) as root,
       coalesce(a.depth, 0) as depth
from codes c left join agg a using (src_file_date, code)
"""

ICD10CM_CATEGORY_COUNTS = f"""
with loaded as ({LOAD_ICD10CM}),
codes as (select distinct src_file_date, code from loaded where code <> ''),
parents as (
  select distinct a.src_file_date, a.code from codes a join codes b
    on a.src_file_date = b.src_file_date and length(b.code) > length(a.code)
   and starts_with(b.code, a.code)
)
select c.src_file_date, upper(substr(c.code, 1, 3)) as category, count(*) as codes,
       count(*) filter (where p.code is null) as billable
from codes c left join parents p using (src_file_date, code)
group by all
"""

ICD10CM_RELEASE_DIFF = f"""
with loaded as ({LOAD_ICD10CM}),
rows as (select distinct src_file_date, code, description from loaded where code <> ''),
rel as (
  select d, p from (
    select src_file_date as d, lag(src_file_date) over (order by src_file_date) as p
    from (select distinct src_file_date from rows)
  ) where p is not null
),
sets as (
  select src_file_date, code, list_sort(list(description)) as ds, min(description) as least
  from rows group by all
),
cur as (select r.d, r.p, s.code, s.ds, s.least from rel r join sets s on s.src_file_date = r.d),
prev as (select r.d, r.p, s.code, s.ds, s.least from rel r join sets s on s.src_file_date = r.p)
select coalesce(c.d, o.d) as src_file_date, coalesce(c.p, o.p) as prior_date,
       coalesce(c.code, o.code) as code,
       case when o.code is null then 'added' when c.code is null then 'deleted' else 'changed' end as change,
       o.least as old_description, c.least as new_description
from cur c full join prev o on c.d = o.d and c.code = o.code
where o.code is null or c.code is null or c.ds <> o.ds
"""

ICD10PCS_SECTION_COUNTS = f"""
with loaded as ({LOAD_ICD10PCS}),
codes as (select distinct src_file_date, code from loaded where code <> '')
select src_file_date, substr(code, 1, 1) as section,
       case when length(code) >= 2 then substr(code, 2, 1) end as body_system,
       count(*) as codes
from codes group by all
"""

ICD10PCS_RELEASE_DIFF = ICD10CM_RELEASE_DIFF.replace(LOAD_ICD10CM, LOAD_ICD10PCS)

POA_EXEMPT_RELEASE_DIFF = f"""
with loaded as ({LOAD_POA_EXEMPT}),
keys as (select distinct src_file_date, code from loaded where code is not null),
rel as (
  select d, p from (
    select src_file_date as d, lag(src_file_date) over (order by src_file_date) as p
    from (select distinct src_file_date from keys)
  ) where p is not null
),
cur as (select r.d, r.p, k.code from rel r join keys k on k.src_file_date = r.d),
prev as (select r.d, r.p, k.code from rel r join keys k on k.src_file_date = r.p)
select coalesce(c.d, o.d) as src_file_date, coalesce(c.p, o.p) as prior_date,
       coalesce(c.code, o.code) as code,
       case when o.code is null then 'added' else 'removed' end as change
from cur c full join prev o on c.d = o.d and c.code = o.code
where o.code is null or c.code is null
"""

POA_CODES_MISSING_FROM_ICD10CM = f"""
with poa as ({LOAD_POA_EXEMPT}), cm as ({LOAD_ICD10CM}),
codes as (select distinct src_file_date, {_strip("code")} as code from poa where code is not null),
cm_dates as (select distinct src_file_date from cm)
select c.src_file_date, c.code, (d.src_file_date is not null) as cm_release_present
from codes c
left join cm_dates d on d.src_file_date = c.src_file_date
where not exists (
  select 1 from cm where cm.src_file_date = c.src_file_date and cm.code = c.code
)
"""

UPSERT_CURRENT_ICD10CM = f"""
with loaded as ({LOAD_ICD10CM}),
per as (
  select src_file_date, code, min(description) as description
  from loaded where code <> '' group by all
),
spans as (
  select code, min(src_file_date) as first_seen, max(src_file_date) as last_seen from per group by code
)
select s.code, p.description, s.first_seen, s.last_seen,
       s.last_seen < (select max(src_file_date) from per) as retired
from spans s join per p on p.code = s.code and p.src_file_date = s.last_seen
"""

PARSE_CODE_LISTS = f"""
with files as (
  select distinct path from release_lines
  where (starts_with(path, '/landing/icd10cm/') or starts_with(path, '/landing/icd10pcs/'))
    and (starts_with(regexp_extract(path, '[^/]*$'), 'icd10cm_codes')
         or starts_with(regexp_extract(path, '[^/]*$'), 'icd10pcs_codes'))
), firsts as (
  select path, min(line_no) as first_no from release_lines group by path
), lines as (
  select l.path, l.line_no,
         case when l.line_no = f.first_no then regexp_replace(l.line, '^\\x{{feff}}', '') else l.line end as t
  from release_lines l join files using (path) join firsts f using (path)
)
select path, line_no, {_strip("substr(t, 1, 8)")} as code, {_strip("substr(t, 9)")} as description
from lines
"""

PARSE_POA_LISTS = """
with files as (
  select distinct path from release_lines
  where starts_with(path, '/landing/icd10cm_poa/')
    and starts_with(regexp_extract(path, '[^/]*$'), 'POAexemptCodes')
    and contains(regexp_extract(path, '[^/]*$'), '.txt')
), firsts as (
  select path, min(line_no) as first_no from release_lines group by path
), parts as (
  select l.path, l.line_no, string_split(regexp_replace(l.line, '\\r$', ''), chr(9)) as f
  from release_lines l join files using (path) join firsts x using (path)
  where l.line_no > x.first_no
)
select path, line_no,
       case when len(f) >= 3 then f[2] end as code,
       case when len(f) >= 3 then f[3] end as description,
       len(f) >= 3 as valid
from parts
"""

FILE_RELEASE_DATES = """
with paths as (
  select distinct path from release_lines
  union
  select distinct path from workbook_files
), named as (
  select path, regexp_extract(path, '[^/]*$') as name,
         regexp_replace(regexp_extract(path, '[^/]*$'), '(.)\\.[^.]*$', '\\1') as stem
  from paths
), typed as (
  select *, case
    when starts_with(path, '/landing/icd10cm/') and starts_with(name, 'icd10cm_codes')
         and not contains(name, '_addenda_') then 'icd10cm'
    when starts_with(path, '/landing/icd10cm_poa/') and starts_with(name, 'POAexemptCodes')
         and contains(name, '.txt') then 'icd10cm_poa_exempt'
    when starts_with(path, '/landing/icd10pcs/') and starts_with(name, 'icd10pcs_codes') then 'icd10pcs'
    when starts_with(path, '/landing/hcpcs/') and regexp_matches(name, '^HCPC.*\\.xls')
         and not contains(lower(name), '_changes') and not contains(lower(name), '_corrections')
         and not contains(lower(name), '_trans') then 'hcpcs'
    when starts_with(path, '/landing/ncci/') and regexp_matches(name, '\\.xlsx$') then 'ncci_mue'
    when starts_with(path, '/landing/ptp/') and regexp_matches(name, '^cci.*\\.[Tt][Xx][Tt]$') then 'ncci_ptp'
  end as dataset,
  split_part(substr(path, length('/landing/ptp/') + 1), '/', 1) as folder,
  substr(split_part(regexp_replace(regexp_extract(path, '[^/]*$'), '(.)\\.[^.]*$', '\\1'), '_', 5), 1, 10) as mue_token
  from named
)
select path, dataset,
  case
    when dataset in ('icd10cm', 'icd10pcs') and regexp_matches(right(stem, 4), '^[0-9]{4}$')
      then make_date(cast(right(stem, 4) as integer), 9, 30)
    when dataset = 'icd10cm_poa_exempt' and regexp_matches(right(stem, 2), '^[0-9]{2}$')
      then make_date(2000 + cast(right(stem, 2) as integer), 9, 30)
    when dataset = 'hcpcs' and regexp_matches(substr(name, 5, 4), '^[0-9]{4}$')
         and substr(name, 10, 3) in ('JAN', 'APR', 'JUL', 'OCT')
      then make_date(cast(substr(name, 5, 4) as integer),
                     case substr(name, 10, 3) when 'JAN' then 1 when 'APR' then 4 when 'JUL' then 7 else 10 end, 1)
    when dataset = 'ncci_mue'
      then cast(coalesce(try_strptime(mue_token, '%m-%d-%Y'), try_strptime(mue_token, '%Y-%m-%d')) as date)
    when dataset = 'ncci_ptp' and regexp_matches(folder, '^[0-9]{4}q[1-4]$')
      then make_date(cast(substr(folder, 1, 4) as integer),
                     case substr(folder, 5, 2) when 'q1' then 1 when 'q2' then 3 when 'q3' then 6 else 9 end, 1)
  end as src_file_date,
  case
    when dataset = 'ncci_mue' then split_part(stem, '_', 3)
    when dataset = 'ncci_ptp' then case when starts_with(name, 'ccipra') then 'practitioner' else 'hospital' end
  end as tag
from typed
where dataset is not null
"""

SAME_NAME_CONFLICTS = """
with paths as (
  select distinct path from release_lines
  union
  select path from workbook_files
), named as (select path, regexp_extract(path, '[^/]*$') as file_name from paths),
groups as (
  select file_name, max(path) as chosen_path from named group by file_name having count(distinct path) > 1
),
conflicts as (select n.file_name, n.path, g.chosen_path from named n join groups g using (file_name)),
text_same as (
  select c.path,
         not exists (
           (select line_no, line from release_lines r where r.path = c.path
            except select line_no, line from release_lines r where r.path = c.chosen_path)
           union all
           (select line_no, line from release_lines r where r.path = c.chosen_path
            except select line_no, line from release_lines r where r.path = c.path)
         ) as same
  from conflicts c
  where c.path in (select path from release_lines)
),
book_same as (
  select c.path, a.content = b.content as same
  from conflicts c join workbook_files a on a.path = c.path join workbook_files b on b.path = c.chosen_path
)
select c.file_name, c.path, c.path = c.chosen_path as chosen,
       coalesce(t.same, b.same) as same_content
from conflicts c left join text_same t using (path) left join book_same b using (path)
"""

ICD10CM_ORPHAN_CODES = f"""
with loaded as ({LOAD_ICD10CM}),
codes as (select distinct src_file_date, code from loaded where code <> '')
select c.src_file_date, c.code, substr(c.code, 1, 3) as category
from codes c
where length(c.code) > 3
  and not exists (select 1 from codes p where p.src_file_date = c.src_file_date and p.code = substr(c.code, 1, 3))
"""

VALIDATE_STAGED_FILES = """
with paths as (select distinct path from release_lines),
files as (
  select path, regexp_extract(path, '[^/]*$') as name,
         regexp_replace(regexp_extract(path, '[^/]*$'), '(.)\\.[^.]*$', '\\1') as stem,
         case
           when starts_with(path, '/landing/icd10cm/') and starts_with(regexp_extract(path, '[^/]*$'), 'icd10cm_codes')
                and not contains(regexp_extract(path, '[^/]*$'), '_addenda_') then 'icd10cm'
           when starts_with(path, '/landing/icd10cm_poa/') and starts_with(regexp_extract(path, '[^/]*$'), 'POAexemptCodes')
                and contains(regexp_extract(path, '[^/]*$'), '.txt') then 'icd10cm_poa_exempt'
           when starts_with(path, '/landing/icd10pcs/') and starts_with(regexp_extract(path, '[^/]*$'), 'icd10pcs_codes') then 'icd10pcs'
           when starts_with(path, '/landing/ptp/') and regexp_matches(regexp_extract(path, '[^/]*$'), '^cci.*\\.[Tt][Xx][Tt]$') then 'ncci_ptp'
         end as dataset
  from paths
),
taken as (select * from files where dataset is not null),
lines as (
  select l.path, l.line_no, l.line, t.dataset,
         min(l.line_no) over (partition by l.path) as first_no,
         row_number() over (partition by l.path order by l.line_no) as pos,
         regexp_replace(l.line, '\\r$', '') as text
  from release_lines l join taken t using (path)
)
select path, line_no, 'bom' as "check" from lines
 where line_no = first_no and starts_with(line, chr(65279))
union all
select path, line_no, 'short_poa_line' from lines
 where dataset = 'icd10cm_poa_exempt' and line_no > first_no and len(string_split(text, chr(9))) < 3
union all
select path, line_no, 'ptp_field_count' from lines
 where dataset = 'ncci_ptp' and pos > 6 and text <> ''
   and len(string_split(regexp_replace(text, '"([^"]|"")*"', '', 'g'), chr(9))) <> 7
union all
select path, null, 'bad_year' from taken
 where (dataset in ('icd10cm', 'icd10pcs') and not regexp_matches(right(stem, 4), '^[0-9]{4}$'))
    or (dataset = 'icd10cm_poa_exempt' and not regexp_matches(right(stem, 2), '^[0-9]{2}$'))
union all
select path, null, 'bad_quarter' from taken
 where dataset = 'ncci_ptp'
   and not regexp_matches(split_part(substr(path, length('/landing/ptp/') + 1), '/', 1), '^[0-9]{4}q[1-4]$')
union all
select path, null, 'duplicate_name' from taken
 where name in (select name from taken group by name having count(distinct path) > 1)
"""


def _tokens(expr: str) -> str:
    """Distinct lower-cased runs of Unicode letters and digits of a text, as a list."""
    split = f"regexp_split_to_array(lower({expr}), '[^\\p{{L}}\\p{{N}}]+')"
    return f"list_distinct(list_filter({split}, lambda t: t <> ''))"


NEAR_DUPLICATE_DESCRIPTIONS = f"""
with loaded as ({LOAD_ICD10CM}),
recs as (
  select distinct src_file_date, code, description, {_tokens("description")} as toks
  from loaded where code <> ''
),
pairs as (
  select a.src_file_date, least(a.code, b.code) as code_a, greatest(a.code, b.code) as code_b,
         len(list_intersect(a.toks, b.toks)) / len(list_distinct(list_concat(a.toks, b.toks))) as sim
  from recs a join recs b on a.src_file_date = b.src_file_date and a.code < b.code
  where len(a.toks) > 0 and len(b.toks) > 0
)
select src_file_date, code_a, code_b, max(sim) as sim from pairs where sim >= 0.9 group by all
"""

DELETED_TO_ADDED_CROSSWALK = f"""
with diff as ({ICD10CM_RELEASE_DIFF}),
del as (select src_file_date, code, {_tokens("old_description")} as toks from diff where change = 'deleted'),
add as (select src_file_date, code, {_tokens("new_description")} as toks from diff where change = 'added'),
scored as (
  select d.src_file_date, d.code as deleted_code, a.code as added_code,
         len(list_intersect(d.toks, a.toks)) / len(list_distinct(list_concat(d.toks, a.toks))) as sim
  from del d join add a on d.src_file_date = a.src_file_date
  where len(d.toks) > 0 and len(a.toks) > 0
),
ranked as (
  select *, row_number() over (partition by src_file_date, deleted_code order by sim desc, added_code) as rn
  from scored where sim >= 0.5
)
select src_file_date, deleted_code, added_code, sim from ranked where rn = 1
"""

ORACLE_SQL: dict[str, str] = {
    "load_icd10cm": LOAD_ICD10CM,
    "load_icd10pcs": LOAD_ICD10PCS,
    "load_poa_exempt": LOAD_POA_EXEMPT,
    "route_archives": ROUTE_ARCHIVES,
    "latest_page_fetches": LATEST_PAGE_FETCHES,
    "icd10cm_code_parents": ICD10CM_CODE_PARENTS,
    "icd10cm_category_counts": ICD10CM_CATEGORY_COUNTS,
    "icd10cm_release_diff": ICD10CM_RELEASE_DIFF,
    "icd10pcs_release_diff": ICD10PCS_RELEASE_DIFF,
    "icd10pcs_section_counts": ICD10PCS_SECTION_COUNTS,
    "poa_exempt_release_diff": POA_EXEMPT_RELEASE_DIFF,
    "poa_codes_missing_from_icd10cm": POA_CODES_MISSING_FROM_ICD10CM,
    "upsert_current_icd10cm": UPSERT_CURRENT_ICD10CM,
    "parse_code_lists": PARSE_CODE_LISTS,
    "parse_poa_lists": PARSE_POA_LISTS,
    "file_release_dates": FILE_RELEASE_DATES,
    "same_name_conflicts": SAME_NAME_CONFLICTS,
    "icd10cm_orphan_codes": ICD10CM_ORPHAN_CODES,
    "validate_staged_files": VALIDATE_STAGED_FILES,
    "near_duplicate_descriptions": NEAR_DUPLICATE_DESCRIPTIONS,
    "deleted_to_added_crosswalk": DELETED_TO_ADDED_CROSSWALK,
}
