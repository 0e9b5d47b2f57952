"""Parse and validate JSON responses to history requests. Malformed responses never fail a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.missing import finite_or_null_sql
from hazecast.sources.entries import flatten_entries
from hazecast.sources.schemas import Feed

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Add `list` (the typed entries) and `fault` ('http_error', 'malformed', or null for a usable response).

    Responses with a fault have a null `list` and keep their `body`. For all others, `body` is set to null.

    A body that matches the feed's schema is parsed once. Otherwise it is reparsed entry by entry, so a field with a
    type mismatch becomes null without affecting other fields.
    """
    entries = F.when(
        F.col("http_status") == 200,
        F.coalesce(_parse_list_strict(feed), _parse_list_lenient(feed)),
    )
    # Use explode so `list` is evaluated once. Spark would inline a plain column expression into downstream filters.
    parsed_df = responses.select("*", F.explode(F.array(entries)).alias("list"))
    fault_sql = "CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error' WHEN list IS NULL THEN 'malformed' END"
    return parsed_df.withColumns(
        {"fault": F.expr(fault_sql), "body": F.expr("IF(list IS NULL, body, NULL)")}
    )


def unpack_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Flatten responses to one row per entry, keeping a single row for each response without entries.

    The result is the input to `readings` and `filter_unusable_responses`.
    """
    return flatten_entries(
        parse_responses(responses, feed), feed, *responses.columns, "fault", outer=True
    )


def readings(unpacked: DataFrame, feed: Feed) -> DataFrame:
    """Return one reading per entry of each usable response, including duplicates and entries with null fields."""
    entries_df = unpacked.where("entry_no IS NOT NULL")
    return entries_df.select(
        "response_id", "entry_no", "location_id", "dt", *feed.measure_paths
    )


def judge_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Classify each response, adding `fault`, the `entries` and `incomplete_entries` counts, and `verdict`."""
    fields = (
        "entry.dt",
        *(finite_or_null_sql(f"entry.{path}") for path in feed.measure_paths.values()),
    )
    any_null_sql = " OR ".join(f"{field} IS NULL" for field in fields)
    counts_df = parse_responses(responses, feed).selectExpr(
        "* EXCEPT (list)",
        "BIGINT(coalesce(array_size(list), 0)) AS entries",
        f"BIGINT(coalesce(array_size(filter(list, entry -> {any_null_sql})), 0)) AS incomplete_entries",
    )
    completeness_sql = "CASE WHEN entries = 0 THEN 'empty' WHEN incomplete_entries > 0 THEN 'incomplete' ELSE 'ok' END"
    return counts_df.withColumn(
        "verdict", F.expr(f"coalesce(fault, {completeness_sql})")
    )


def filter_unusable_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the responses to quarantine, with their raw body and their fault as `verdict`."""
    return parsed_df.where("fault IS NOT NULL").withColumn("verdict", F.col("fault"))


def _parse_json_body(body: Column, *fields: str) -> Column:
    """Parse the body as a struct, returning null unless it is exactly one JSON object matching the declared types.

    Spark's parser ignores anything after the first JSON value. To detect trailing content, the body is parsed in an
    array between two sentinels. These hold the body's own hash, which it cannot contain, so it cannot spoof them.
    """
    body_hash = F.md5(body)
    sentinel = F.concat(F.lit('{"body_seal":"'), body_hash, F.lit('"}'))
    envelope = F.concat(
        F.lit('{"parts":['),
        sentinel,
        F.lit(","),
        body,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    schema = f"parts ARRAY<STRUCT<{', '.join(('body_seal STRING', *fields))}>>, misfit STRING"

    def extract_document(parsed: Column) -> Column:
        first, document, last = (F.get(parsed.parts, i) for i in range(3))
        sentinels_match = (
            (F.array_size(parsed.parts) == 3)
            & (first.body_seal == body_hash)
            & (last.body_seal == first.body_seal)
        )
        return F.when(parsed.misfit.isNull() & sentinels_match, document)

    return F.transform(
        F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)), extract_document
    )[0]


def _parse_list_strict(feed: Feed) -> Column:
    """Parse the body's `list`, defaulting to an empty array. Return null on malformed JSON or any type mismatch."""
    document = _parse_json_body(F.col("body"), f"list ARRAY<{feed.entry_type}>")
    return F.transform(
        F.array(document),
        lambda doc: F.when(doc.isNotNull(), F.coalesce(doc.list, F.array())),
    )[0]


def _parse_list_lenient(feed: Feed) -> Column:
    """Parse the body's `list` entry by entry, tolerating type mismatches. Return null on malformed JSON."""

    def parse_entry(entry: Column) -> Column:
        wrapped = F.concat(F.lit('{"entry":'), entry, F.lit("}"))
        return F.from_json(
            wrapped, f"entry {feed.entry_type}", _STRICT_JSON_OPTIONS
        ).entry

    # Replace escaped quotes so that a string entry containing JSON cannot be parsed as an object.
    sanitized_body = F.regexp_replace("body", r'\\(\\|"|u0022)', r"\\/")
    raw_entries = F.coalesce(
        _parse_json_body(sanitized_body, "list ARRAY<STRING>").list, F.array()
    )
    return F.when(
        _parse_json_body(F.col("body")).isNotNull(),
        F.transform(raw_entries, parse_entry),
    )
