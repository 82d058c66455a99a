"""Captured API responses of the paged feeds.

A page body is ``{"success": ..., "result": {"total": N, "records": [...]}}``.
Bodies are parsed with ``from_json`` on the executors; records become
``map<string,string>`` so that a field may arrive as a JSON number or string
and still be read by name. Failed requests (non-200, HTML error pages, NULL or
truncated bodies) give no records.

Choosing the latest page of a request is done on the page keys only (no body),
and the chosen page ids are semi-joined back, so large bodies are never shuffled
by a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.functions.periods import as_timestamp
from flatlake.schemas import RATE_EXTRA_COLUMNS, RATE_VALUE_COLUMNS, RESALE_RAW_COLUMNS

ENVELOPE = "struct<result: struct<total: string, records: array<map<string,string>>>>"


# Everything outside numbers (text between them, whole strings), then a number.
BARE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def number(text: Column) -> Column:
    """A double from its text, else NULL; type suffixes as in '85D' are no numbers."""
    t = F.trim(text)
    return F.when(~t.rlike(r"[0-9.][dDfF]\z"), t.try_cast("double"))


def whole_number(text: Column) -> Column:
    """A whole number from its text ('1985', '1985.0'), else NULL."""
    t = F.trim(text)
    d = number(t)
    return (F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("bigint"))
            .when(~F.isnan(d) & (d == F.floor(d)) & (F.abs(d) < 9.0e18), d.cast("bigint")))


def parsed_pages(pages: DataFrame, keep_body: bool = False) -> DataFrame:
    """Pages with ``records`` (array, NULL when the body has none) and ``total``.

    Numbers are quoted before parsing, so that they keep their text (``400000.00``).
    """
    env = F.from_json(F.regexp_replace("body", BARE_NUMBER, '$1"$2"'), ENVELOPE)
    return pages.select(
        "page_id", "dataset", "requested_at", "params", "status",
        *(["body"] if keep_body else []),
        env["result"]["records"].alias("records"),
        whole_number(env["result"]["total"]).alias("total"),
    )


def page_ok() -> Column:
    """A successful page: status 200 and a body with ``result.records``."""
    return (F.col("status") == 200) & F.col("records").isNotNull()


def feed_records(pages: DataFrame) -> DataFrame:
    """One row per record of every parseable page: ``page_id, dataset, total, pos, record``."""
    p = parsed_pages(pages).where(F.col("records").isNotNull())
    return p.select("page_id", "dataset", "total",
                    F.posexplode("records").alias("pos", "record")).select(
        "page_id", "dataset", "total", F.col("pos").cast("int").alias("pos"), "record")


def is_probe(params: Column) -> Column:
    """The freshness probe request (``sort: month desc``)."""
    return F.coalesce(F.get_json_object(params, "$.sort") == "month desc", F.lit(False))


def latest_ok_pages(pages: DataFrame, dataset: str, drop_probes: bool) -> DataFrame:
    """Successful pages of ``dataset``, only the latest one per ``params`` value.

    The query fails when the pages of a request hold fewer records than its total.
    """
    p = parsed_pages(pages.where(F.col("dataset") == dataset)).where(page_ok())
    if drop_probes:
        p = p.where(~is_probe(F.col("params")))
    at = F.struct("requested_at", "page_id")
    keys = p.groupBy("params").agg(
        F.max_by(F.struct("page_id", "total", F.size("records").alias("n")), at).alias("k"), F.max(at).alias("at")
    ).select("k.*", "at", request_key(F.lit(dataset), F.col("params")).alias("request"))
    requests = keys.groupBy(F.col("request").alias("asked")).agg(
        F.sum("n").alias("received"), F.max_by("total", "at").alias("declared"))
    short = F.raise_error(F.format_string(
        "request %s delivered %d of %d records", F.coalesce("asked", F.lit("without filter")), "received", "declared"))
    whole = keys.join(requests, F.col("request").eqNullSafe(F.col("asked"))).where(
        F.when(F.col("received") < F.col("declared"), short.cast("boolean")).otherwise(F.lit(True)))
    return p.join(whole.select("page_id"), "page_id", "left_semi")


def _records(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "params", F.explode("records").alias("r"))


def resale_feed_rows(pages: DataFrame) -> DataFrame:
    """Typed resale records of the latest successful page per request, with
    the request's ``params`` and ``page_id``."""
    rec = _records(latest_ok_pages(pages, "resale", drop_probes=True))
    return rec.select("page_id", "params", *resale_record_columns(F.col("r")))


def resale_record_columns(r: Column) -> list[Column]:
    """Typed resale raw columns read by name from a record map."""
    cols = []
    for c in RESALE_RAW_COLUMNS:
        v = r[c]
        if c in ("floor_area_sqm", "resale_price"):
            v = number(v)
        elif c == "lease_commence_date":
            v = whole_number(v)
        cols.append(v.alias(c))
    return cols


def resale_feed_extract(pages: DataFrame) -> DataFrame:
    """Typed resale records; identical records are kept."""
    return resale_feed_rows(pages).select(*RESALE_RAW_COLUMNS)


def rates_feed_extract(pages: DataFrame) -> DataFrame:
    """Typed raw rate records of the latest successful page per request."""
    rec = _records(latest_ok_pages(pages, "rates", drop_probes=False))
    return rec.select(*rate_record_columns(F.col("r")))


def rate_record_columns(r: Column) -> list[Column]:
    """Typed rate raw columns read by name from a record map."""
    return [
        r["end_of_day"].alias("end_of_day"),
        *[number(r[c]).alias(c) for c in RATE_VALUE_COLUMNS],
        *[r[c].alias(c) for c in RATE_EXTRA_COLUMNS],
    ]


def request_key(dataset: Column, params: Column) -> Column:
    """The request a page belongs to: its month filter or its day range."""
    return (F.when(dataset == "resale", F.get_json_object(params, "$.filters"))
            .when(dataset == "rates", F.get_json_object(params, "$['between[end_of_day]']")))


def page_plan_check(pages: DataFrame, page_sizes: dict[str, int]) -> DataFrame:
    """Per request: pages and records expected from the declared total against
    what successful pages delivered."""
    p = parsed_pages(pages.where(~is_probe(F.col("params"))))
    p = p.select(
        "dataset", request_key(F.col("dataset"), F.col("params")).alias("request"),
        F.coalesce(F.get_json_object("params", "$.offset").try_cast("bigint"), F.lit(0))
        .alias("offset"),
        "requested_at", "page_id", "total", "status", "records",
        F.size("records").alias("n_rec"),
    )
    ok_at = F.when(page_ok(), F.struct("requested_at", "page_id"))
    offsets = p.groupBy("dataset", "request", "offset").agg(
        F.max(ok_at).alias("at"), F.max_by("n_rec", ok_at).alias("n_rec"), F.max_by("total", ok_at).alias("total"))
    out = offsets.groupBy("dataset", "request").agg(
        F.max_by("total", "at").alias("total"),
        F.count("at").cast("int").alias("offsets_received"),
        F.coalesce(F.sum("n_rec"), F.lit(0)).cast("bigint").alias("records_received"))
    size = F.lit(None).cast("int")
    for ds, n in page_sizes.items():
        size = F.when(F.col("dataset") == ds, F.lit(n)).otherwise(size)
    expected = F.when(F.col("total") == 0, F.lit(1)).otherwise(
        F.ceil(F.col("total") / size)).cast("int")
    return out.select(
        "dataset", "request", "total", expected.alias("pages_expected"),
        "offsets_received", "records_received",
    ).withColumn(
        "complete",
        (F.col("records_received") == F.col("total"))
        & (F.col("offsets_received") == F.col("pages_expected")),
    )


def feed_page_errors(pages: DataFrame) -> DataFrame:
    """Requests with a failed page: attempts, failures, first failure, recovery."""
    p = parsed_pages(pages).select("dataset", "params", "requested_at",
                                   (~F.coalesce(page_ok(), F.lit(False))).alias("failed"))
    agg = p.groupBy("dataset", "params").agg(
        F.count(F.lit(1)).cast("int").alias("n_attempts"),
        F.count_if("failed").cast("int").alias("n_failed"),
        F.min(F.when(F.col("failed"), F.col("requested_at"))).alias("first_failure"),
        F.max(F.when(~F.col("failed"), F.col("requested_at"))).alias("last_success"),
    ).where(F.col("n_failed") > 0)
    return agg.select(
        "dataset", "params", "n_attempts", "n_failed", "first_failure",
        F.coalesce(F.col("last_success") > F.col("first_failure"), F.lit(False)).alias("recovered"),
    )


def latest_source_period(pages: DataFrame, as_of: str | dt.datetime | None) -> DataFrame:
    """Per dataset: the latest valid period in successful pages before ``as_of``."""
    from flatlake.functions.periods import STRICT_DAY, is_strict_month

    p = parsed_pages(pages)
    if as_of is not None:
        p = p.where(F.col("requested_at") < F.lit(as_of_timestamp(as_of)))
    rec = p.where(page_ok()).select("dataset", F.explode("records").alias("r"))
    month = F.col("r")["month"]
    day = F.col("r")["end_of_day"]
    valid_day = day.rlike(STRICT_DAY) & F.try_to_date(day, "yyyy-MM-dd").isNotNull()
    period = (F.when((F.col("dataset") == "resale") & is_strict_month(month), month)
              .when((F.col("dataset") == "rates") & F.coalesce(valid_day, F.lit(False)), day))
    return (rec.select("dataset", period.alias("p")).where(F.col("p").isNotNull())
            .groupBy("dataset").agg(F.max("p").alias("latest")))


def earliest_source_month(pages: DataFrame, as_of) -> DataFrame:
    """The earliest valid resale month in successful pages before ``as_of``."""
    from flatlake.functions.periods import is_strict_month

    p = parsed_pages(pages.where(F.col("dataset") == "resale"))
    if as_of is not None:
        p = p.where(F.col("requested_at") < F.lit(as_of_timestamp(as_of)))
    month = F.col("r")["month"]
    rec = p.where(page_ok()).select(F.explode("records").alias("r"))
    return (rec.where(is_strict_month(month)).groupBy(F.lit("resale").alias("dataset"))
            .agg(F.min(month).alias("earliest")))


def as_of_timestamp(as_of) -> Column:
    return F.lit(as_timestamp(as_of)).cast("timestamp")


def ordered_window(rows: DataFrame, order: list[Column], offset: int, limit: int) -> DataFrame:
    """Rows at positions ``offset .. offset + limit - 1`` of ``order``, with ``pos``.

    Spark plans ``orderBy().offset().limit()`` as a top-k that keeps at most
    ``offset + limit`` rows per partition, so no full sort is shuffled.
    """
    from pyspark.sql import Window

    page = rows.orderBy(*order).offset(offset).limit(limit)
    w = Window.orderBy(*order)
    return page.select((F.row_number().over(w) - 1 + offset).cast("bigint").alias("pos"), "*")


def ordered_rates_extract(pages: DataFrame, offset: int = 200, limit: int = 100) -> DataFrame:
    """One window of the rate feed in ascending day order, as the paged reader
    requests it."""
    cols = ["end_of_day", *RATE_VALUE_COLUMNS]
    rows = rates_feed_extract(pages).select(*cols)
    order = [F.col(c).asc_nulls_first() for c in cols]
    return ordered_window(rows, order, offset, limit)
