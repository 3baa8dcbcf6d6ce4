"""Parse an LLM's JSON replies into insight records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    from_json,
    get,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from fillbook.functions.money import sum_or_zero
from fillbook.operators.frames import union_all
from fillbook.operators.joins import lookup

# Text fields expected in a reply, and the placeholder for a missing field.
INSIGHT_KEYS = ("anomaly_summary", "risk_explanation", "operational_insight")
MISSING_TEXT_PLACEHOLDER = "—"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"?'
_CANDIDATE_ID_PATTERN = r"\b[A-Za-z]+[-_]?\d+\b"


def with_insights(replies: DataFrame) -> DataFrame:
    """Parse ``reply_text`` and add the three insight columns and a ``valid`` flag.

    A reply is valid if it is exactly one JSON object in which each insight key is absent or holds a
    string. Invalid replies produce null insight columns and never fail the job.
    """
    parsed_df = replies.withColumns(
        {
            "_documents": _parse_with_sentinel(col("reply_text")),
            "_keys": json_object_keys("reply_text"),
        }
    )
    reply = get("_documents", 0)
    sentinel = get("_documents", 1)
    is_valid = isnotnull("_keys") & (sentinel["end_mark"] == sha2("reply_text", 256))
    for key in INSIGHT_KEYS:
        is_valid &= ~array_contains("_keys", key) | reply[key].startswith(":")
    texts = {
        key: coalesce(substr(reply[key], lit(2)), lit(MISSING_TEXT_PLACEHOLDER))
        for key in INSIGHT_KEYS
    }
    validated_df = parsed_df.withColumn("valid", coalesce(is_valid, lit(False)))
    insight_columns = {key: when(col("valid"), text) for key, text in texts.items()}
    return validated_df.withColumns(insight_columns).drop("_documents", "_keys")


def parse_insights(replies: DataFrame) -> DataFrame:
    """Parse each stored reply into an insight record."""
    metadata_columns = (
        "model",
        "generated_at",
        "execution_date",
        "prompt_tokens",
        "completion_tokens",
    )
    return with_insights(replies).select(
        "reply_id", *INSIGHT_KEYS, *metadata_columns, "valid"
    )


def latest_insights(insights: DataFrame) -> DataFrame:
    """Return reply counts, token usage and the latest valid insight per execution date, even if later attempts failed."""
    candidate = when(
        col("valid"), struct("generated_at", "reply_id", "model", *INSIGHT_KEYS)
    )
    daily_df = insights.groupBy("execution_date").agg(
        count("*").alias("replies"),
        count_if(~col("valid")).alias("invalid_replies"),
        (sum_or_zero("prompt_tokens") + sum_or_zero("completion_tokens")).alias(
            "total_tokens"
        ),
        F.max(candidate).alias("latest"),
    )
    latest_fields = ("reply_id", "generated_at", "model", *INSIGHT_KEYS)
    return daily_df.withColumns(
        {name: col("latest")[name] for name in latest_fields}
    ).drop("latest")


def fact_check(
    insights: DataFrame, users: DataFrame, risk_mart: DataFrame
) -> DataFrame:
    """Return the counts and sorted ids of the unknown and unflagged accounts mentioned in each valid insight.

    A token counts as an account id if it matches a real id apart from its numeric part, which excludes tickers and
    amounts. *Unknown* accounts do not exist; *unflagged* accounts appear in the risk explanation but have no
    risk events. An insight with neither is ``grounded``.
    """

    def extract_ids(text: Column | str) -> Column:
        return array_distinct(regexp_extract_all(text, lit(_CANDIDATE_ID_PATTERN), 0))

    def collect_sorted_ids(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("user_id"))))

    id_format = regexp_replace("user_id", r"\d+", "0").alias("shape")
    valid_df = insights.filter("valid")
    candidate_ids = valid_df.select(
        "reply_id",
        "execution_date",
        extract_ids("risk_explanation").alias("blamed"),
        explode(extract_ids(concat_ws(" ", *INSIGHT_KEYS))).alias("user_id"),
    )
    mentions = lookup(
        candidate_ids.select("*", id_format),
        users.select(id_format).distinct(),
        "shape",
        "left_semi",
    )
    flagged_users = risk_mart.select(
        "user_id", lit(True).alias("is_flagged")
    ).distinct()
    accounts = (
        users.select("user_id")
        .distinct()
        .join(flagged_users, "user_id", "left")
        .fillna({"is_flagged": False})
    )
    findings = union_all(
        [
            valid_df.select("reply_id", "execution_date"),
            lookup(mentions, accounts, "user_id"),
        ]
    )
    unknown_ids = collect_sorted_ids(isnull("is_flagged"))
    unflagged_ids = collect_sorted_ids(
        ~col("is_flagged") & array_contains("blamed", col("user_id"))
    )
    return findings.groupBy("reply_id", "execution_date").agg(
        count("user_id").alias("named_accounts"),
        size(unknown_ids).cast("bigint").alias("unknown_accounts"),
        size(unflagged_ids).cast("bigint").alias("unflagged_accounts"),
        (size(unknown_ids) + size(unflagged_ids) == 0).alias("grounded"),
        array_join(unknown_ids, ",").alias("unknown_ids"),
        array_join(unflagged_ids, ",").alias("unflagged_ids"),
    )


def _parse_with_sentinel(text: Column) -> Column:
    """Parse ``[text, {"end_mark": <hash of text>}]`` after prefixing each string field's value with a colon.

    ``from_json`` ignores trailing content after the first value. The sentinel is the second element only
    if the text is exactly one JSON value, and a reply cannot forge its own hash. ``from_json`` also coerces
    fields of any type to string, so the colon prefix identifies the values that were originally strings.
    """
    field_pattern = rf'("{_JSON_STRING_TAIL_PATTERN})(?:[ \t\r\n]*(:)[ \t\r\n]*(")({_JSON_STRING_TAIL_PATTERN}))?'
    prefixed_json = regexp_replace(text, field_pattern, "$1$2$3$2$4")
    wrapped_json = concat(
        lit("["), prefixed_json, lit(', {"end_mark": "'), sha2(text, 256), lit('"}]')
    )
    fields = ", ".join(f"{key}: string" for key in (*INSIGHT_KEYS, "end_mark"))
    return from_json(wrapped_json, f"array<struct<{fields}>>", _STRICT_JSON_OPTIONS)
