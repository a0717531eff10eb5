"""Mapping raw records of both feeds onto the unified ten-column table.

Each mapping is one projection of column expressions over the parsed VARIANT
record, so it runs inside whole-stage code generation with no Python on the
rows.  Defaults apply only to absent keys: an explicit null stays NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.functions import dates as D
from docketlake.functions import json as J
from docketlake.schema import (
    API_JURISDICTION,
    API_SOURCE,
    BULK_JURISDICTION,
    BULK_SOURCE,
    DEFAULT_STATE,
    UNIFIED_COLUMNS,
)


def _date10(v: Column, key: str) -> Column:
    """First ten characters of a date field; NULL when absent, null or ''."""
    raw = J.text(J.field(v, key))
    return F.when(raw.isNull() | (raw == ""), F.lit(None)).otherwise(D.first10(raw))


def api_columns(rec: Column, court: Column) -> list[Column]:
    """The unified columns of an API record tagged with its court."""
    filing = _date10(rec, "date_created")
    year, month = D.year_month(filing, unparsed=None)
    return [
        J.id_text(rec).alias("case_id"),
        court.cast("string").alias("court"),
        F.lit(API_JURISDICTION).alias("jurisdiction"),
        filing.alias("filing_date"),
        _date10(rec, "date_filed").alias("decision_date"),
        J.given_text(rec, "case_name").alias("case_name"),
        F.lit(1).cast("int").alias("document_count"),
        F.lit(API_SOURCE).alias("source"),
        year.alias("year"),
        month.alias("month"),
    ]


def resolved_court(rec: Column) -> Column:
    """Court of a bulk case: an object's slug if that key exists, else its name, else ''.

    Text is taken as is, null gives NULL and an absent key gives ''.  Numbers,
    booleans and arrays give their JSON text.
    """
    court = J.field(rec, "court")
    slug = J.field(court, "slug")
    name = J.field(court, "name")
    k = J.kind(court)
    return (
        F.when(court.isNull(), F.lit(""))
        .when(k == "null", F.lit(None))
        .when(k == "object", F.when(slug.isNotNull(), J.text_or_json(slug))
              .when(name.isNotNull(), J.text_or_json(name)).otherwise(F.lit("")))
        .when(k == "string", J.text(court))
        .otherwise(F.to_json(court))
    )


def court_kind(rec: Column) -> Column:
    """'object', 'text', 'null' or 'absent' for a case's court value; 'other' for anything else."""
    court = J.field(rec, "court")
    k = J.kind(court)
    return (
        F.when(court.isNull(), F.lit("absent"))
        .when(k == "null", F.lit("null"))
        .when(k == "object", F.lit("object"))
        .when(k == "string", F.lit("text"))
        .otherwise(F.lit("other"))
    )


def opinions_length(rec: Column) -> Column:
    """Length of the top-level opinions array; NULL when absent, null or not an array."""
    opinions = J.as_array(J.field(rec, "opinions"))
    return F.when(opinions.isNotNull(), F.size(opinions)).cast("int")


def document_count(rec: Column) -> Column:
    """Number of top-level opinions, at least 1."""
    return F.greatest(F.coalesce(opinions_length(rec), F.lit(1)), F.lit(1)).cast("int")


def bulk_date(rec: Column) -> Column:
    """decision_date when that key exists (even if null), else date, else ''."""
    decision = J.field(rec, "decision_date")
    fallback = J.field(rec, "date")
    return (
        F.when(decision.isNotNull(), J.text(decision))
        .when(fallback.isNotNull(), J.text(fallback))
        .otherwise(F.lit(""))
    )


def padded(date_text: Column) -> Column:
    """Partial ISO dates completed to a full date: '1846-11' to '1846-11-01', '1846' to '1846-01-01'."""
    return (
        F.when(date_text.rlike(r"^[0-9]{4}-[0-9]{2}\z"), F.concat(date_text, F.lit("-01")))
        .when(date_text.rlike(r"^[0-9]{4}\z"), F.concat(date_text, F.lit("-01-01")))
        .otherwise(date_text)
    )


def bulk_columns(rec: Column, pad_partial_dates: bool = False) -> list[Column]:
    """The unified columns of a bulk case.

    Dates are kept as given; ``pad_partial_dates`` completes year-month and
    year-only dates to the first day instead, as some consumers expect.
    """
    d = bulk_date(rec)
    year, month = D.year_month(d, unparsed=0)
    first = D.first10(d)
    if pad_partial_dates:
        first = padded(first)
    return [
        J.id_text(rec).alias("case_id"),
        resolved_court(rec).alias("court"),
        F.lit(BULK_JURISDICTION).alias("jurisdiction"),
        first.alias("filing_date"),
        first.alias("decision_date"),
        J.given_text(rec, "name").alias("case_name"),
        document_count(rec).alias("document_count"),
        F.lit(BULK_SOURCE).alias("source"),
        year.alias("year"),
        month.alias("month"),
    ]


def normalize_api(records: DataFrame) -> DataFrame:
    """API records (page_id, position, court, rec) to unified rows keyed by page_id, position."""
    return records.select("page_id", "position", *api_columns(F.col("rec"), F.col("court")))


def normalize_bulk(cases: DataFrame, pad_partial_dates: bool = False) -> DataFrame:
    """Bulk cases (path, position, rec) to unified rows keyed by path, position."""
    return cases.select("path", "position", *bulk_columns(F.col("rec"), pad_partial_dates))


def court_resolve(cases: DataFrame) -> DataFrame:
    rec = F.col("rec")
    return cases.select("path", "position", court_kind(rec).alias("court_kind"), resolved_court(rec).alias("court"))


def opinion_counts(cases: DataFrame) -> DataFrame:
    rec = F.col("rec")
    return cases.select(
        "path", "position", opinions_length(rec).alias("opinions_length"), document_count(rec).alias("document_count")
    )


def union_sources(api_rows: DataFrame, bulk_rows: DataFrame) -> DataFrame:
    """Both feeds' unified rows in one table; duplicates and equal ids across feeds are kept."""
    return api_rows.select(*UNIFIED_COLUMNS).unionByName(bulk_rows.select(*UNIFIED_COLUMNS))


def iso_text(ts: Column) -> Column:
    """A timestamp as ISO text with microseconds, e.g. 2025-03-20T00:00:01.000000."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def with_tags(rec: Column, tags: dict[str, Column]) -> Column:
    """The record as JSON text with the tag keys set (an existing key of that name is replaced)."""
    names = list(tags)
    kept = F.map_filter(J.as_object(rec), lambda k, v: ~k.isin(names))
    added = F.create_map(*[x for name in names for x in (F.lit(name), tags[name].cast("variant"))])
    return F.to_json(F.map_concat(kept, added))


def run_time(ingested_at: _dt.datetime) -> Column:
    return F.lit(ingested_at).cast("timestamp")


def api_tagged_json(rec: Column, court: Column, ingested_at: _dt.datetime) -> Column:
    """An API record as JSON text tagged with _source_court and _ingested_at."""
    return with_tags(rec, {"_source_court": court, "_ingested_at": iso_text(run_time(ingested_at))})


def bulk_tagged_json(rec: Column, ingested_at: _dt.datetime, state: str = DEFAULT_STATE) -> Column:
    """A bulk case as JSON text tagged with _source, _jurisdiction and _ingested_at."""
    return with_tags(
        rec,
        {
            "_source": F.lit(BULK_SOURCE),
            "_jurisdiction": F.lit(state),
            "_ingested_at": iso_text(run_time(ingested_at)),
        },
    )


def tag_api(records: DataFrame, ingested_at: _dt.datetime) -> DataFrame:
    """API records with provenance: the page's court and one ingest time for the run."""
    return records.select(
        F.lit("api").alias("feed"),
        F.col("page_id").cast("string").alias("ref"),
        "position",
        F.col("court").alias("source_court"),
        F.lit(None).cast("string").alias("source_tag"),
        F.lit(None).cast("string").alias("jurisdiction_tag"),
        run_time(ingested_at).alias("ingested_at"),
        api_tagged_json(F.col("rec"), F.col("court"), ingested_at).alias("record"),
    )


def tag_bulk(cases: DataFrame, ingested_at: _dt.datetime, state: str = DEFAULT_STATE) -> DataFrame:
    """Bulk cases with provenance: source 'cap', the configured state and one ingest time."""
    return cases.select(
        F.lit("bulk").alias("feed"),
        F.col("path").alias("ref"),
        "position",
        F.lit(None).cast("string").alias("source_court"),
        F.lit(BULK_SOURCE).alias("source_tag"),
        F.lit(state).alias("jurisdiction_tag"),
        run_time(ingested_at).alias("ingested_at"),
        bulk_tagged_json(F.col("rec"), ingested_at, state).alias("record"),
    )
