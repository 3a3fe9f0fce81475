"""Raw submission payloads (JSON or form-encoded) to typed rows plus rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _form_values(payload: Column, field: str) -> Column:
    """All decoded values of ``field`` in a form-encoded payload, in order.

    Repeated keys are kept as several values; '+' means a space.
    """
    pairs = F.filter(F.split(payload, "&"), lambda p: p != F.lit(""))
    decoded = F.transform(
        pairs,
        lambda p: F.struct(
            F.try_url_decode(F.replace(F.split_part(p, F.lit("="), F.lit(1)), F.lit("+"), F.lit(" "))).alias("k"),
            F.try_url_decode(
                F.replace(
                    F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, 1 << 30)).otherwise(F.lit("")),
                    F.lit("+"),
                    F.lit(" "),
                )
            ).alias("v"),
        ),
    )
    return F.transform(F.filter(decoded, lambda kv: kv["k"] == F.lit(field)), lambda kv: kv["v"])


def ingest_form(df: DataFrame, payload_col: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Typed fields from form-encoded payloads, with every failure listed.

    Each declared field takes its first value cast to the declared type;
    ``errors`` holds '<field>:repeated' for repeated keys, '<field>:type' for
    values that do not cast, and 'payload:encoding' for bad percent-escapes.
    """
    payload = F.col(payload_col)
    fields = []
    errors = []
    for f in schema.fields:
        values = _form_values(payload, f.name)
        first = F.try_element_at(values, F.lit(1))
        typed = first.try_cast(f.dataType) if f.dataType != T.StringType() else first
        fields.append(typed.alias(f.name))
        errors.append(F.when(F.size(values) > 1, F.lit(f"{f.name}:repeated")))
        errors.append(F.when(first.isNotNull() & (first != "") & typed.isNull(), F.lit(f"{f.name}:type")))
    bad_encoding = F.exists(
        F.filter(F.split(payload, "&"), lambda p: p != F.lit("")),
        lambda p: F.try_url_decode(p).isNull(),
    )
    errors.append(F.when(bad_encoding, F.lit("payload:encoding")))
    out = df.select(*keys, *fields, F.array_compact(F.array(*errors)).alias("errors"))
    return out.withColumn("accepted", F.size("errors") == 0)


def ingest_json(df: DataFrame, payload_col: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Typed fields from JSON payloads; malformed documents are rejected whole."""
    payload = F.col(payload_col)
    parsed = F.from_json(payload, schema, {"mode": "PERMISSIVE"})
    valid = F.try_parse_json(payload).isNotNull()
    out = df.select(*keys, parsed.alias("_p"), valid.alias("_ok"))
    return out.select(
        *keys,
        *[F.col(f"_p.{f.name}").alias(f.name) for f in schema.fields],
        F.when(F.col("_ok"), F.array().cast("array<string>")).otherwise(F.array(F.lit("payload:json"))).alias("errors"),
    ).withColumn("accepted", F.size("errors") == 0)


# Query-string fields the site's API and forms accept.
REQUEST_PARAMS = T.StructType(
    [
        T.StructField("limit", T.IntegerType()),
        T.StructField("programme", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("graduation_year", T.IntegerType()),
        T.StructField("token", T.StringType()),
        T.StructField("k", T.IntegerType()),
    ]
)


def request_parameters(requests: DataFrame) -> DataFrame:
    """Typed query-string parameters of every request that carries a query string."""
    with_query = requests.where(F.instr("url", "?") > 0).withColumn(
        "_query", F.substr("url", F.instr("url", "?") + 1)
    )
    return ingest_form(with_query, "_query", REQUEST_PARAMS, ["request_id", "url"])
