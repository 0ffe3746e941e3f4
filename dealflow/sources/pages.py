"""Landed API pages: envelope fields, page chains and the records they reach.

A landing table holds one row per fetched page:
``run_id, entity, page_no, request_token, body[, fetched_at]``. Pages of one
``(run_id, entity)`` form a chain; page ``k+1`` is reached only if page ``k``
is reached, usable (a JSON object with ``success`` true), non-empty, and
points at page ``k+1``'s request token: by ``next_cursor`` for cursor-paged
entities, by ``pagination.next_start`` (or the offset plus the page size) for
offset-paged ones.

Reachability is worked out on page metadata alone, without holding a chain in
one task: each page is joined to its predecessor on ``(run_id, entity,
page_no - 1)``, the first unlinked page of each chain is found by an aggregate,
and that per-chain cutoff is joined back to the page keys. Bodies meet the
reached keys on ``(run_id, entity, page_no)``, so a long chain's bodies are
spread over all tasks, and only reached ones are taken apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.json_fields import field, json_boolean, json_long, json_string, json_type
from dealflow.sources.tables import CURSOR_ENTITIES, OFFSET_ENTITIES

PAGE_SIZE = 100
CHAIN = ["run_id", "entity"]
PAGE_KEY = ["run_id", "entity", "page_no"]

RECORD_COLUMNS = ["run_id", "entity", "page_no", "record_no", "record_id", "record"]


def _parsed(pages: DataFrame, *more: str) -> DataFrame:
    body = F.col("body")
    v = F.try_parse_json(body)
    is_object = v.isNotNull() & body.rlike(r"^[ \t\r\n]*[{]")
    return pages.select(
        *PAGE_KEY,
        F.col("request_token").cast("string").alias("request_token"),
        F.when(is_object, v).alias("v"),
        *more,
    )


def _envelope(parsed: DataFrame, *more: str) -> DataFrame:
    v = F.col("v")
    data = field(v, "$.data")
    record_count = F.when(json_type(data).startswith("ARRAY"), F.size(F.try_variant_get(data, "$", "array<variant>")))
    return parsed.select(
        *PAGE_KEY,
        "request_token",
        v.isNotNull().alias("is_json"),
        F.coalesce(json_boolean(v, "$.success"), F.lit(False)).alias("success"),
        json_string(v, "$.error").alias("error"),
        F.coalesce(record_count, F.lit(0)).cast("bigint").alias("record_count"),
        json_string(v, "$.additional_data.next_cursor").alias("next_cursor"),
        F.coalesce(json_boolean(v, "$.additional_data.pagination.more_items_in_collection"), F.lit(False)).alias(
            "more_items"
        ),
        json_long(v, "$.additional_data.pagination.next_start").alias("next_start"),
        *more,
    )


def page_envelope_fields(pages: DataFrame) -> DataFrame:
    """Envelope fields of every landed page, with defaults for absent fields and non-JSON bodies."""
    return _envelope(_parsed(pages)).drop("request_token")


def _next_token(style: Column) -> Column:
    """The request token the next page must carry, or null when the chain stops here."""
    usable = F.col("is_json") & F.col("success")
    go_on = usable & (F.col("record_count") > 0)
    cursor_next = F.when(go_on & (F.coalesce(F.length("next_cursor"), F.lit(0)) > 0), F.col("next_cursor"))
    offset_next = F.when(
        go_on & F.col("more_items"),
        F.coalesce(F.col("next_start"), F.try_add(F.col("request_token").try_cast("bigint"), F.lit(PAGE_SIZE))).cast(
            "string"
        ),
    )
    return F.when(style == "cursor", cursor_next).when(style == "offset", offset_next)


def paging_style(entity: Column) -> Column:
    return F.when(entity.isin(*CURSOR_ENTITIES), F.lit("cursor")).when(entity.isin(*OFFSET_ENTITIES), F.lit("offset"))


def page_meta(pages: DataFrame, *more: str) -> DataFrame:
    """Envelope metadata of each page of a paged entity, with its paging style, next token and ``more`` columns."""
    env = _envelope(_parsed(pages, *more), *more).withColumn("style", paging_style(F.col("entity")))
    return env.where(F.col("style").isNotNull()).withColumn("expected_next", _next_token(F.col("style")))


def chain_cutoffs(meta: DataFrame) -> DataFrame:
    """Per chain: whether page 0 is present and the first page number that is not reached.

    ``first_break`` is the smallest page number above 0 whose predecessor is
    missing or does not point at it; pages below it are reached when page 0 is
    present. Null means every present page is reached.
    """
    prev = meta.select(
        *CHAIN,
        (F.col("page_no") + 1).alias("page_no"),
        F.col("expected_next").alias("prev_expected_next"),
    )
    linked = meta.select(*PAGE_KEY, "request_token").join(prev, PAGE_KEY, "left")
    is_linked = F.coalesce(F.col("prev_expected_next") == F.col("request_token"), F.lit(False))
    return linked.groupBy(*CHAIN).agg(
        F.max(F.col("page_no") == 0).alias("has_first_page"),
        F.min(F.when((F.col("page_no") > 0) & ~is_linked, F.col("page_no"))).alias("first_break"),
    )


def reached_condition() -> Column:
    return F.col("has_first_page") & (F.col("first_break").isNull() | (F.col("page_no") < F.col("first_break")))


def has_records() -> Column:
    """Whether a page's metadata tells of records to read."""
    return F.col("is_json") & F.col("success") & (F.col("record_count") > 0)


def reached_pages(meta: DataFrame) -> DataFrame:
    """Metadata of the reached pages of every chain."""
    cut = chain_cutoffs(meta)
    return meta.join(cut, CHAIN, "inner").where(reached_condition()).drop("has_first_page", "first_break")


def _page_record_variants(pages: DataFrame) -> DataFrame:
    """One row per data element of each usable page, the element kept as a variant."""
    v = F.col("v")
    usable = v.isNotNull() & F.coalesce(json_boolean(v, "$.success"), F.lit(False))
    data = F.try_variant_get(v, "$.data", "array<variant>")
    return _parsed(pages).where(usable).select(
        *PAGE_KEY, F.posexplode(data).alias("record_no", "rec")
    ).withColumn("record_no", F.col("record_no").cast("bigint"))


def record_variants(pages: DataFrame, entities: tuple[str, ...]) -> DataFrame:
    """Reached records of ``entities`` as variants, with their page position."""
    pages = pages.where(F.col("entity").isin(*entities))
    # Only pages with records are looked up, so the keys are those of usable pages.
    reached = reached_pages(page_meta(pages)).where(has_records()).select(*PAGE_KEY)
    return _page_record_variants(pages.join(reached, PAGE_KEY, "left_semi"))


def _record_id(rec: Column) -> Column:
    sub = field(rec, "$.id")
    return F.when(json_type(sub) != "VOID", F.try_variant_get(sub, "$", "string"))


def _as_text(records: DataFrame) -> DataFrame:
    return records.select(
        *PAGE_KEY,
        "record_no",
        _record_id(F.col("rec")).alias("record_id"),
        F.to_json("rec").alias("record"),
    )


def page_records(pages: DataFrame) -> DataFrame:
    """Records of the given pages, reached or not: position, id as text and the record as JSON text."""
    return _as_text(_page_record_variants(pages))


def scan_records(pages: DataFrame, entities: tuple[str, ...]) -> DataFrame:
    """Reached records of ``entities``: position, id as text and the record as JSON text."""
    return _as_text(record_variants(pages, entities))


def scan_cursor_pages(pages: DataFrame) -> DataFrame:
    """Records reached along each cursor-paged chain (deals, organizations, activities)."""
    return scan_records(pages, CURSOR_ENTITIES)


def scan_offset_pages(pages: DataFrame) -> DataFrame:
    """Records reached along each offset-paged chain (leads, users, notes)."""
    return scan_records(pages, OFFSET_ENTITIES)


def extraction_status(pages: DataFrame) -> DataFrame:
    """Per run and entity: ``complete``, ``incomplete`` or ``failed``, with reach counts and error text."""
    return chain_status(page_meta(pages))


def links_onward() -> Column:
    """Whether a page's metadata says that another page follows."""
    return F.when(F.col("style") == "cursor", F.coalesce(F.length("next_cursor"), F.lit(0)) > 0).otherwise(F.col("more_items"))


def chain_status(meta: DataFrame) -> DataFrame:
    """The extraction status of every chain in page metadata."""
    cut = chain_cutoffs(meta)
    marked = meta.join(cut, CHAIN, "inner").withColumn("reached", reached_condition())
    usable = F.col("is_json") & F.col("success")
    last = F.struct(
        usable.alias("usable"),
        (F.col("record_count") > 0).alias("has_data"),
        links_onward().alias("links_onward"),
        F.col("error").alias("error"),
    )
    per_chain = marked.groupBy(*CHAIN).agg(
        F.count_if(F.col("reached")).cast("bigint").alias("pages_reached"),
        F.coalesce(F.sum(F.when(F.col("reached") & usable, F.col("record_count"))), F.lit(0))
        .cast("bigint")
        .alias("records"),
        F.max_by(F.when(F.col("reached"), last), F.when(F.col("reached"), F.col("page_no"))).alias("last"),
    )
    status = (
        F.when(F.col("pages_reached") == 0, F.lit("incomplete"))
        .when(~F.col("last.usable"), F.lit("failed"))
        .when(~F.col("last.has_data"), F.lit("complete"))
        .when(F.col("last.links_onward"), F.lit("incomplete"))
        .otherwise(F.lit("complete"))
    )
    error = F.when((F.col("pages_reached") > 0) & ~F.col("last.usable"), F.col("last.error"))
    return per_chain.select(*CHAIN, status.alias("status"), "pages_reached", "records", error.alias("error"))


def page_fetch_timeline(pages: DataFrame) -> DataFrame:
    """Per run and entity, over the reached pages: how many, first and last fetch time, the
    fetch rate and the longest wait between one page and the next.

    The wait is read by joining each reached page to its predecessor on
    ``(run_id, entity, page_no - 1)`` rather than by a window over the chain,
    so a long chain is spread over many tasks.
    """
    cut = chain_cutoffs(page_meta(pages))
    timed = pages.select(*PAGE_KEY, "fetched_at").join(cut, CHAIN, "inner").where(reached_condition())
    timed = timed.select(*PAGE_KEY, "fetched_at")
    prev = timed.select(*CHAIN, (F.col("page_no") + 1).alias("page_no"), F.col("fetched_at").alias("prev_fetched_at"))
    gaps = timed.join(prev, PAGE_KEY, "left").withColumn(
        "gap", F.timestamp_diff("MICROSECOND", F.col("prev_fetched_at"), F.col("fetched_at")) / F.lit(1_000_000.0)
    )
    per_chain = gaps.groupBy(*CHAIN).agg(
        F.count(F.lit(1)).alias("pages"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.max("gap").alias("max_gap_seconds"),
    )
    span = F.timestamp_diff("MICROSECOND", F.col("first_fetch"), F.col("last_fetch")) / F.lit(1_000_000.0)
    return per_chain.select(
        *CHAIN,
        "pages",
        "first_fetch",
        "last_fetch",
        span.alias("span_seconds"),
        F.when(span > 0, F.col("pages") / (span / F.lit(60.0))).alias("pages_per_minute"),
        "max_gap_seconds",
    )


def run_record_ids(pages: DataFrame, run_id: str, entity: str) -> DataFrame:
    """Distinct non-null record ids reached in one run of one entity."""
    entities = CURSOR_ENTITIES if entity in CURSOR_ENTITIES else OFFSET_ENTITIES
    recs = scan_records(pages.where((F.col("run_id") == run_id) & (F.col("entity") == entity)), entities)
    return recs.where(F.col("record_id").isNotNull()).select("record_id").distinct()


def run_diff(pages: DataFrame, run_a: str, run_b: str, entity: str) -> DataFrame:
    """Record ids in exactly one of two runs: ``added`` when only in ``run_b``, ``removed`` when only in ``run_a``."""
    a = run_record_ids(pages, run_a, entity).withColumn("in_a", F.lit(True))
    b = run_record_ids(pages, run_b, entity).withColumn("in_b", F.lit(True))
    both = a.join(b, "record_id", "full")
    return both.where(F.col("in_a").isNull() | F.col("in_b").isNull()).select(
        "record_id", F.when(F.col("in_a").isNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change")
    )


# DuckDB SQL stating what the page scans return, used to check the Spark plans.
# The chain is followed with a recursive CTE, page by page, which is the
# plain reading of the reach rule.
def _in(entities: tuple[str, ...]) -> str:
    return "(" + ", ".join(f"'{e}'" for e in entities) + ")"


_PAGE_META_SQL = f"""
env AS (
  SELECT run_id, entity, page_no, request_token,
         CASE WHEN json_valid(body) THEN (CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END) END AS j
  FROM api_pages),
meta AS (
  SELECT run_id, entity, page_no, request_token, j,
         j IS NOT NULL AS is_json,
         coalesce(json_type(j, '$.success') = 'BOOLEAN' AND CAST(json_extract(j, '$.success') AS BOOLEAN), false)
           AS success,
         CASE WHEN json_type(j, '$.error') = 'VARCHAR' THEN json_extract_string(j, '$.error') END AS error,
         CAST(CASE WHEN json_type(j, '$.data') = 'ARRAY' THEN json_array_length(j, '$.data') ELSE 0 END AS BIGINT)
           AS record_count,
         CASE WHEN json_type(j, '$.additional_data.next_cursor') = 'VARCHAR'
              THEN json_extract_string(j, '$.additional_data.next_cursor') END AS next_cursor,
         coalesce(json_type(j, '$.additional_data.pagination.more_items_in_collection') = 'BOOLEAN'
                  AND CAST(json_extract(j, '$.additional_data.pagination.more_items_in_collection') AS BOOLEAN),
                  false) AS more_items,
         CASE WHEN json_type(j, '$.additional_data.pagination.next_start') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(j, '$.additional_data.pagination.next_start') AS BIGINT) END AS next_start
  FROM env),
linked AS (
  SELECT *,
         CASE WHEN entity IN {_in(CURSOR_ENTITIES)} THEN
                CASE WHEN is_json AND success AND record_count > 0 AND length(next_cursor) > 0 THEN next_cursor END
              WHEN entity IN {_in(OFFSET_ENTITIES)} THEN
                CASE WHEN is_json AND success AND record_count > 0 AND more_items
                     THEN CAST(coalesce(next_start, TRY_CAST(request_token AS BIGINT) + {PAGE_SIZE}) AS VARCHAR) END
         END AS next_token
  FROM meta),
chain AS (
  SELECT run_id, entity, page_no FROM linked WHERE page_no = 0
  UNION ALL
  SELECT n.run_id, n.entity, n.page_no
  FROM chain c
  JOIN linked p ON p.run_id = c.run_id AND p.entity = c.entity AND p.page_no = c.page_no
  JOIN linked n ON n.run_id = p.run_id AND n.entity = p.entity AND n.page_no = p.page_no + 1
  WHERE p.next_token = n.request_token)
"""

PAGE_ENVELOPE_FIELDS_SQL = f"""
WITH {_PAGE_META_SQL}
SELECT run_id, entity, page_no, is_json, success, error, record_count, next_cursor, more_items, next_start FROM meta
"""


def _scan_sql(entities: tuple[str, ...]) -> str:
    return f"""
WITH RECURSIVE {_PAGE_META_SQL},
recs AS (
  SELECT m.run_id, m.entity, m.page_no, CAST(json_extract(m.j, '$.data') AS JSON[]) AS data
  FROM chain c JOIN linked m USING (run_id, entity, page_no)
  WHERE m.is_json AND m.success AND m.entity IN {_in(entities)})
SELECT run_id, entity, page_no, CAST(i - 1 AS BIGINT) AS record_no,
       json_extract_string(data[i], '$.id') AS record_id, CAST(data[i] AS VARCHAR) AS record
FROM (SELECT *, generate_subscripts(data, 1) AS i FROM recs) r
"""


SCAN_CURSOR_PAGES_SQL = _scan_sql(CURSOR_ENTITIES)
SCAN_OFFSET_PAGES_SQL = _scan_sql(OFFSET_ENTITIES)
SCAN_ALL_PAGES_SQL = _scan_sql(CURSOR_ENTITIES + OFFSET_ENTITIES)

EXTRACTION_STATUS_SQL = f"""
WITH RECURSIVE {_PAGE_META_SQL},
reached AS (SELECT m.* FROM chain c JOIN linked m USING (run_id, entity, page_no)),
agg AS (SELECT run_id, entity, count(*) AS pages_reached,
               sum(CASE WHEN is_json AND success THEN record_count ELSE 0 END) AS records,
               max(page_no) AS last_page
        FROM reached GROUP BY run_id, entity),
pairs AS (SELECT DISTINCT run_id, entity FROM api_pages
          WHERE entity IN {_in(CURSOR_ENTITIES + OFFSET_ENTITIES)})
SELECT p.run_id, p.entity,
       CASE WHEN a.pages_reached IS NULL THEN 'incomplete'
            WHEN NOT (l.is_json AND l.success) THEN 'failed'
            WHEN l.record_count = 0 THEN 'complete'
            WHEN (p.entity IN {_in(CURSOR_ENTITIES)} AND coalesce(length(l.next_cursor), 0) > 0)
              OR (p.entity IN {_in(OFFSET_ENTITIES)} AND l.more_items) THEN 'incomplete'
            ELSE 'complete' END AS status,
       CAST(coalesce(a.pages_reached, 0) AS BIGINT) AS pages_reached,
       CAST(coalesce(a.records, 0) AS BIGINT) AS records,
       CASE WHEN a.pages_reached IS NOT NULL AND NOT (l.is_json AND l.success) THEN l.error END AS error
FROM pairs p LEFT JOIN agg a USING (run_id, entity)
LEFT JOIN linked l ON l.run_id = p.run_id AND l.entity = p.entity AND l.page_no = a.last_page
"""

# Record ids that appeared or disappeared between the two latest deal runs
# (by first fetch time), as run_diff returns by default.
RUN_DIFF_SQL = f"""
WITH runs AS (
  SELECT run_id, row_number() OVER (ORDER BY min(fetched_at) DESC, run_id DESC) AS rn
  FROM api_pages WHERE entity = 'deals' GROUP BY run_id),
picked AS (
  SELECT coalesce(max(CASE WHEN rn = 2 THEN run_id END), max(CASE WHEN rn = 1 THEN run_id END)) AS run_a,
         max(CASE WHEN rn = 1 THEN run_id END) AS run_b
  FROM runs),
ids AS (
  SELECT DISTINCT run_id, record_id FROM ({SCAN_CURSOR_PAGES_SQL}) s
  WHERE entity = 'deals' AND record_id IS NOT NULL),
a AS (SELECT record_id FROM ids JOIN picked ON ids.run_id = picked.run_a),
b AS (SELECT record_id FROM ids JOIN picked ON ids.run_id = picked.run_b)
SELECT record_id, 'added' AS change FROM (SELECT record_id FROM b EXCEPT SELECT record_id FROM a) x
UNION ALL
SELECT record_id, 'removed' AS change FROM (SELECT record_id FROM a EXCEPT SELECT record_id FROM b) y
"""

# Fetch timeline of the reached pages; the wait between pages uses a window
# over each chain here, independent of the join the Spark plan uses.
PAGE_FETCH_TIMELINE_SQL = f"""
WITH RECURSIVE {_PAGE_META_SQL},
r AS (SELECT c.run_id, c.entity, c.page_no, a.fetched_at
      FROM chain c JOIN api_pages a USING (run_id, entity, page_no)),
g AS (SELECT *, CASE WHEN lag(page_no) OVER w = page_no - 1
                     THEN epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w) END / 1000000.0 AS gap
      FROM r WINDOW w AS (PARTITION BY run_id, entity ORDER BY page_no)),
a AS (SELECT run_id, entity, count(*) AS pages, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
             max(gap) AS max_gap_seconds
      FROM g GROUP BY run_id, entity)
SELECT run_id, entity, pages, first_fetch, last_fetch,
       (epoch_us(last_fetch) - epoch_us(first_fetch)) / 1000000.0 AS span_seconds,
       CASE WHEN last_fetch > first_fetch
            THEN pages / ((epoch_us(last_fetch) - epoch_us(first_fetch)) / 1000000.0 / 60.0) END AS pages_per_minute,
       max_gap_seconds
FROM a
"""
