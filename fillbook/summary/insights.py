"""Generate the daily insight with an LLM.

The risk section can far exceed the model's context window, so it is paginated. Each page is sent with
the two top-N sections, and further requests merge the partial insights until one remains.
"""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    desc,
    floor,
    lit,
    sort_array,
    struct,
    to_json,
)

from fillbook.operators.frames import create_literal_df, union_all
from fillbook.sources.scratch import (
    AppendableScratchTable,
    materialize,
    materialize_with_count,
)
from fillbook.sources.tables import Table
from fillbook.sources.warehouse import Warehouse
from fillbook.summary.bundle import (
    CUSTOMERS_SECTION,
    INSTRUMENTS_SECTION,
    RISKS_SECTION,
    Section,
    Summary,
    has_content,
)
from fillbook.summary.context import (
    REPLY_INSTRUCTIONS,
    entry_json,
    build_prompt_intro,
    list_opening,
)
from fillbook.summary.rankings import POSITION_COLUMN
from fillbook.summary.replies import INSIGHT_KEYS, with_insights
from fillbook.summary.service import LanguageModel, send_prompts

logger = logging.getLogger(__name__)

CONCURRENCY = 32
_PAGES_PER_TASK = 8
_MAX_ATTEMPTS = 3


def get_insight_log(warehouse: Warehouse) -> Table:
    """Return the table that logs every insight generation attempt."""
    return Table(warehouse.spark, f"{warehouse.path}/insights")


def latest_insight(warehouse: Warehouse) -> DataFrame:
    """Return the latest logged record with insight text, ignoring any later failed attempts."""
    return (
        get_insight_log(warehouse)
        .read()
        .dropna(subset=INSIGHT_KEYS)
        .orderBy(desc("generated_at"))
        .limit(1)
    )


def generate_insights(
    summary: Summary,
    execution_date: str,
    model: LanguageModel | None,
    page_size: int = 200,
    merge_size: int = 20,
    concurrency: int = CONCURRENCY,
) -> DataFrame:
    """Generate one record with the three insight fields, token usage and a ``status``.

    The status is 'answered' on success; 'invalid_reply' if any page never got a valid reply; 'unreachable',
    which logs a warning instead of raising; 'refused' if both marts were empty; or 'not_configured' if
    ``model`` is None. Only 'answered' records have insight text. Up to ``concurrency`` requests run at once.
    """
    if page_size < 1 or merge_size < 2 or concurrency < 1:
        raise ValueError(
            "a page holds at least one entry, a merge at least two insights, and a wave at least one task"
        )
    spark = summary[RISKS_SECTION].sparkSession
    if not has_content(summary):
        logger.warning(
            "No insight is requested for %s, as there are no customers and no risk signals",
            execution_date,
        )
        record = _build_placeholder_record(spark, "refused")
    elif model is None:
        logger.warning(
            "No language model is configured, so there is no insight for %s",
            execution_date,
        )
        record = _build_placeholder_record(spark, "not_configured")
    else:
        prompts = build_page_prompts(summary, execution_date, page_size)
        record = _map_reduce_prompts(
            prompts, execution_date, model, merge_size, concurrency
        )
    audit_columns = [
        lit(execution_date).alias("execution_date"),
        current_timestamp().alias("generated_at"),
    ]
    return materialize(record.select(*audit_columns, "*"))


def build_page_prompts(
    summary: Summary, execution_date: str, page_size: int
) -> DataFrame:
    """Build ``(page, prompt)`` rows that cover each risk entry exactly once. Page 0 always exists."""

    def render_section(section: Section) -> str:
        entries = (
            summary[section].select(POSITION_COLUMN, entry_json(section)).collect()
        )
        return (
            f"{list_opening(section)}\n"
            + ",\n".join(text for _, text in sorted(entries))
            + "\n]"
        )

    risks = summary[RISKS_SECTION].select(
        (col(POSITION_COLUMN) - 1).alias("item"),
        entry_json(RISKS_SECTION).alias("text"),
    )
    first_page = risks.sparkSession.range(1).toDF("item")
    prefix = "\n".join(
        [
            build_prompt_intro(execution_date),
            render_section(CUSTOMERS_SECTION),
            list_opening(RISKS_SECTION),
        ]
    )
    suffix = "\n".join(
        ["]", render_section(INSTRUMENTS_SECTION), "", REPLY_INSTRUCTIONS]
    )
    return _paginate(union_all([risks, first_page]), page_size, prefix, suffix)


def _paginate(items: DataFrame, size: int, before: str, after: str) -> DataFrame:
    """Build one prompt per ``size`` consecutive items, placing their ``text`` between ``before`` and ``after``."""
    body = array_join(sort_array(collect_list(struct("item", "text")))["text"], ",\n")
    page = floor(col("item") / size).alias("page")
    return items.groupBy(page).agg(
        concat_ws("\n", lit(before), body, lit(after)).alias("prompt")
    )


def _map_reduce_prompts(
    prompts: DataFrame,
    date: str,
    model: LanguageModel,
    merge_size: int,
    concurrency: int,
) -> DataFrame:
    """Send the prompts and merge the replies hierarchically until one insight remains or a page fails."""
    reply_dfs: list[DataFrame] = []
    while True:
        replies, status, page_count = _request_with_retries(prompts, model, concurrency)
        reply_dfs.append(replies)
        valid_df = replies.filter("valid")
        if status != "answered" or page_count == 1:
            break
        partial_df = valid_df.select(
            col("page").alias("item"), to_json(struct(*INSIGHT_KEYS)).alias("text")
        )
        prefix = f"{build_prompt_intro(date)}\n\n# Partial briefings to merge, riskiest customers first\n["
        prompts = _paginate(
            partial_df, merge_size, prefix, f"]\n\n{REPLY_INSTRUCTIONS}"
        )

    insight_df = valid_df.filter(lit(status == "answered")).select(*INSIGHT_KEYS)
    usage_df = union_all(reply_dfs).select(
        "model", "prompt_tokens", "completion_tokens"
    )
    return union_all([insight_df, usage_df]).agg(
        lit(status).alias("status"),
        *(F.max(key).alias(key) for key in INSIGHT_KEYS),
        F.max("model").alias("model"),
        count("model").alias("replies"),
        F.sum("prompt_tokens").alias("prompt_tokens"),
        F.sum("completion_tokens").alias("completion_tokens"),
    )


def _request_with_retries(
    prompts: DataFrame, model: LanguageModel, concurrency: int
) -> tuple[DataFrame, str, int]:
    """Send the prompts, retrying pages with invalid replies. Return all replies, the status and the page count.

    Pages are sent in batches of ``concurrency`` small tasks. Each batch is stored, so a lost task repeats few requests.
    """
    reply_log = AppendableScratchTable(prompts.sparkSession)
    prompts, page_count = materialize_with_count(prompts)
    pending_count = page_count
    for attempt in range(_MAX_ATTEMPTS):
        pending_df = (
            materialize(
                prompts.join(reply_log.read().filter("valid"), "page", "left_anti")
            )
            if attempt
            else prompts
        )
        batch_count = math.ceil(pending_count / (concurrency * _PAGES_PER_TASK))
        for batch_index in range(batch_count):
            batch_df = pending_df.filter(col("page") % batch_count == batch_index)
            replies = with_insights(
                send_prompts(batch_df, model, min(concurrency, pending_count))
            )
            _, metrics = reply_log.add(
                replies, usable=count_if("valid"), reason=F.max("unreachable")
            )
            if metrics["reason"]:
                logger.warning(
                    "No insight was generated, as the language model is unreachable: %s",
                    metrics["reason"],
                )
                return reply_log.read(), "unreachable", page_count
            pending_count -= metrics["usable"]
            if not pending_count:
                return reply_log.read(), "answered", page_count
    logger.error(
        "The language model gave no usable reply in %d attempts", _MAX_ATTEMPTS
    )
    return reply_log.read(), "invalid_reply", page_count


def _build_placeholder_record(spark: SparkSession, status: str) -> DataFrame:
    """Build a record with null insight fields and zero usage for a run that sent no requests."""
    string_fields = ", ".join(
        f"{name} string" for name in ("status", *INSIGHT_KEYS, "model")
    )
    counts = dict.fromkeys(("replies", "prompt_tokens", "completion_tokens"), 0)
    return create_literal_df(
        spark,
        [{"status": status, **counts}],
        f"{string_fields}, {' bigint, '.join(counts)} bigint",
    )
