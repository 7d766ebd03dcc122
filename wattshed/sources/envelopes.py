"""JSON bodies that wrap one array of records, read in the JVM against a declared schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    explode,
    from_json,
    get,
    get_json_object,
    lit,
    octet_length,
    posexplode,
    raise_error,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from wattshed.functions.evaluation import evaluate_once
from wattshed.operators.partitions import TASK, spread, spread_groups

VARIANT_ENTRY_TYPE = "variant"
BODY_BYTES_PER_TASK = 32 << 20

# A ``VARIANT`` holds 128 MiB and is less than eight times as long as its JSON text, so a shorter body always fits.
_SAFE_VARIANT_BYTES = 16 << 20

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def entry_schema(fields: Mapping[str, str]) -> str:
    """The type of one record, from its fields' names and types."""
    return (
        "struct<" + ", ".join(f"`{name}` {kind}" for name, kind in fields.items()) + ">"
    )


def parse_envelopes(df: DataFrame, array_field: str, entry_type: str) -> DataFrame:
    """Parse ``body`` and add ``is_object`` and ``entries``.

    ``is_object`` tells whether the whole body is one well-formed JSON object. ``entries`` is that object's
    ``array_field``, null without such an array. An element or field that does not fit ``entry_type`` is null.

    A body that fits the schema is parsed once. Any other gets a second look as a ``VARIANT``, which tells bad
    syntax from a mistyped value and blanks the elements that would make ``from_json`` give up the whole array.
    A well-formed body that needs this look but is too large for it stops the job rather than lose its entries.
    """
    # Both parsers stop after the first value and ignore what follows. The body is therefore parsed as the
    # first element of a pair whose second holds its checksum, which is reached only if nothing trails.
    checksum = xxhash64("body")
    wrapped = concat(
        lit('{"pair":['),
        "body",
        lit(',{"checksum":'),
        checksum.cast("string"),
        lit("}]}"),
    )
    schema = f"pair array<struct<`{array_field}` array<{entry_type}>, checksum bigint>>, misfit string"
    document = get("_parsed.pair", 0)
    closing = get("_parsed.pair", 1)
    fits = (
        col("_parsed.misfit").isNull()
        & document.isNotNull()
        & (closing["checksum"] == checksum)
    )

    is_whole = (
        try_variant_get(try_parse_json(wrapped), "$.pair[1].checksum", "bigint")
        == checksum
    )
    objects = try_variant_get(
        try_parse_json("body"), f"$.{array_field}", "array<map<string, variant>>"
    )
    salvaged = from_json(to_json(objects), f"array<{entry_type}>", _STRICT_JSON_OPTIONS)

    is_too_large = (octet_length("body") > _SAFE_VARIANT_BYTES) & (
        get_json_object(wrapped, "$.pair[1].checksum") == checksum.cast("string")
    )
    is_object = col("body").rlike(r"^\s*\{")

    def outcome(is_object: bool, entries: Column) -> Column:
        return struct(lit(is_object).alias("is_object"), entries.alias("entries"))

    opened = (
        when(fits, outcome(True, document[array_field]))
        .when(is_object & is_whole, outcome(True, salvaged))
        .when(
            is_object & is_too_large,
            raise_error("a JSON body with mistyped values is too large to salvage"),
        )
        .otherwise(outcome(False, lit(None)))
    )
    return (
        df.withColumn(
            "_parsed", evaluate_once(from_json(wrapped, schema, _STRICT_JSON_OPTIONS))
        )
        .withColumn("_parsed", evaluate_once(opened))
        .select(*df.columns, "_parsed.*")
    )


def explode_timestamped_entries(df: DataFrame, ts: Column) -> DataFrame:
    """Replace ``entries`` by one row per ``entry`` that has a ``ts``, with its zero-based ``position``."""
    entries = df.select("*", posexplode("entries").alias("position", "entry")).drop(
        "entries"
    )
    return entries.withColumn("ts", evaluate_once(ts)).filter(col("ts").isNotNull())


def explode_fields(df: DataFrame) -> DataFrame:
    """Replace an undeclared ``entry`` by one row per ``field_name`` and ``VARIANT`` ``value``."""
    fields = col("entry").try_cast("map<string, variant>")
    return df.select("*", explode(fields).alias("field_name", "value")).drop("entry")


def deduplicate_responses(
    responses: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Drop the copies of responses that landed more than once, before any of them is parsed.

    ``within`` names columns that copies share. Responses that are partitioned by them are not shuffled again.
    """
    return responses.dropDuplicates([*within, "response_id"])


@dataclass(frozen=True)
class PartitionPlan:
    """How many ``tasks`` the bodies of each ``group`` fill, and whether copies must go before they are dealt out."""

    group: Column | None
    tasks: Mapping[int, float]
    thin_first: bool


def plan_partitions(responses: DataFrame, group: Column | None = None) -> PartitionPlan:
    """Measure the bodies right away. ``group`` is a number with few values and no nulls, such as a partition's."""
    number = lit(0) if group is None else group
    n_bytes = zeroifnull(F.sum(octet_length("body")))
    # A flood of copies of one response is better thinned out where it is read than sent to one task.
    # Rows of one id in different groups would not meet at all.
    thin_first = (n_bytes > BODY_BYTES_PER_TASK) | (F.min(number) != F.max(number))
    sizes = responses.groupBy("response_id").agg(
        F.min(number).alias("group"),
        n_bytes.alias("n_bytes"),
        thin_first.alias("thin_first"),
    )
    groups = sizes.groupBy("group").agg(
        F.sum("n_bytes").alias("n_bytes"), bool_or("thin_first").alias("thin_first")
    )
    found = sorted(groups.collect())
    tasks = {row.group: row.n_bytes / BODY_BYTES_PER_TASK for row in found}
    return PartitionPlan(group, tasks, any(row.thin_first for row in found))


def repartition_and_deduplicate(
    responses: DataFrame, shares: PartitionPlan | None = None
) -> DataFrame:
    """:func:`landed_once`, which sorts whole bodies, in tasks of bounded size that never mix two groups.

    ``shares`` may have been measured on more rows than ``responses``. Without them the bodies are measured right away.
    """
    shares = shares or plan_partitions(responses)
    if shares.group is None or not shares.tasks:
        tasks = sum(shares.tasks.values())
        return deduplicate_responses(
            responses
            if shares.thin_first or not tasks
            else spread(responses, ["response_id"], tasks)
        )
    deal = partial(
        spread_groups, keys=["response_id"], group=shares.group, tasks=shares.tasks
    )
    dealt = (
        deal(deduplicate_responses(responses))
        if shares.thin_first
        else deduplicate_responses(deal(responses), within=[TASK])
    )
    return dealt.drop(TASK)
