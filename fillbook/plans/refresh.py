"""Daily refresh job: load the raw tables, build the models, run quality checks and summarize."""

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import date
from uuid import uuid4

from fillbook.functions.rules import DEFAULT_RULES, Rules
from fillbook.plans.build import build_models, publish_views
from fillbook.quality.gate import run_gate
from fillbook.schemas import ENTITIES
from fillbook.sources.changes import ChangeLog
from fillbook.sources.delivery import RAW_LAYER, load_delivery
from fillbook.sources.files import Manifest
from fillbook.sources.parquet import read_input
from fillbook.sources.warehouse import Warehouse
from fillbook.summary.bundle import Summary, has_content, build_summary, store_summary
from fillbook.summary.context import write_context
from fillbook.summary.insights import CONCURRENCY, generate_insights, get_insight_log
from fillbook.summary.replies import INSIGHT_KEYS
from fillbook.summary.service import LanguageModel

logger = logging.getLogger(__name__)

STEPS = ("load", "build", "check", "summarize")


@dataclass(frozen=True)
class RefreshOptions:
    """Run settings for source format, change logging, customer classification, insight generation and retries."""

    source_format: str = "csv"
    rules: Rules = DEFAULT_RULES
    language_model: LanguageModel | None = None
    model_concurrency: int = CONCURRENCY
    log_changes: bool = False
    retries: int = 2
    retry_delay_seconds: float = 180

    def __post_init__(self):
        if self.source_format not in ("csv", "parquet"):
            raise ValueError(
                f"the source format is 'csv' or 'parquet', not {self.source_format!r}"
            )


@dataclass
class Run:
    """The state of one run, persisted in the warehouse directory to survive process restarts.

    ``status`` is 'done', 'failed' or 'skipped' for each step that has ended, and ``notes`` holds its
    result message (for 'summarize', the document's directory). ``attempts`` lists the steps started
    in each attempt of the run. ``insight_status`` is the status of the language model request.
    """

    run_date: str
    source: str
    outcome: str | None = None
    failed_checks: int | None = None
    insight_status: str | None = None
    status: dict[str, str] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)
    attempts: list[list[str]] = field(default_factory=list)

    @property
    def succeeded(self) -> bool:
        return self.outcome == "summarized"


def run_daily_refresh(
    source: str,
    warehouse: Warehouse,
    run_date: date,
    options: RefreshOptions = RefreshOptions(),
) -> Run:
    """Refresh the warehouse from the files in ``source`` and produce the summary for ``run_date``.

    The outcome is 'summarized' on success. Otherwise it is the first that applies of 'load_failed'
    (nothing changed), 'gate_failed' (new marts written, but no summary) and 'nothing_to_summarize'.
    These data failures are not retried. A step that raises any other error is retried, and if the
    process crashes or retries are exhausted, the same call resumes after the last completed step.
    Calling this for a run that has already ended reruns it from the start.
    """
    return _RefreshRunner(source, warehouse, run_date, options).execute()


def get_last_run(warehouse: Warehouse) -> Run | None:
    """Return the journal of the latest run, finished or not, or None if there is none."""
    journal_data = _get_journal_manifest(warehouse).read()
    return Run(**journal_data) if journal_data else None


def _get_journal_manifest(warehouse: Warehouse) -> Manifest:
    return Manifest(warehouse.spark, f"{warehouse.path}/runs")


class _Rejected(Exception):
    """Non-retryable error raised when a step rejects the data."""

    def __init__(self, outcome: str, reason: str):
        super().__init__(reason)
        self.outcome = outcome


class _RefreshRunner:
    """Executes one attempt of a run. Each step is idempotent and returns a note for the journal."""

    def __init__(
        self, source: str, warehouse: Warehouse, run_date: date, options: RefreshOptions
    ):
        self.warehouse = warehouse
        self.options = options
        last_run = get_last_run(warehouse)
        should_resume = last_run and (
            last_run.run_date,
            last_run.source,
            last_run.outcome,
        ) == (str(run_date), source, None)
        self.run = last_run if should_resume else Run(str(run_date), source)

    def execute(self) -> Run:
        self.run.attempts.append([])
        if "build" in self.run.status:
            publish_views(self.warehouse)
        try:
            for step in STEPS:
                if step not in self.run.status:
                    self.run.attempts[-1].append(step)
                    self._save()
                    self.run.notes[step] = self._with_retries(getattr(self, step))
                    self.run.status[step] = "done"
            self.run.outcome = "summarized"
        except _Rejected as error:
            self.run.outcome, self.run.notes[step] = error.outcome, str(error)
            self.run.status = (
                dict.fromkeys(STEPS, "skipped") | self.run.status | {step: "failed"}
            )
            logger.error(
                "The run of %s ended with %s: %s",
                self.run.run_date,
                self.run.outcome,
                error,
            )
        self._save()
        return self.run

    def load(self) -> str:
        spark = self.warehouse.spark
        source = self.run.source
        if self.options.source_format == "parquet":
            self.warehouse.store(
                RAW_LAYER,
                {e.table: read_input(spark, source, e.table) for e in ENTITIES},
            )
            return "copied from Parquet"
        if self.options.log_changes:
            report = ChangeLog(self.warehouse).load(
                source, date.fromisoformat(self.run.run_date)
            )
        else:
            report = load_delivery(self.warehouse, source)
        if report.failed:
            raise _Rejected(
                "load_failed", f"faulty headers and records: {report.faulty}"
            )
        return f"records: {report.records}"

    def build(self) -> str:
        build_models(self.warehouse, self.options.rules)
        return "views published and marts stored"

    def check(self) -> str:
        gate_result = run_gate(self.warehouse)
        self.run.failed_checks = len(gate_result.failed)
        if not gate_result.passed:
            raise _Rejected("gate_failed", "; ".join(gate_result.failed))
        return "all checks passed"

    def summarize(self) -> str:
        summary = build_summary(self.warehouse)
        if not has_content(summary):
            raise _Rejected("nothing_to_summarize", "both marts are empty")
        summary = store_summary(self.warehouse, summary)
        context_path = (
            f"{self.warehouse.path}/context/{self.run.run_date}/{uuid4().hex}"
        )
        write_context(summary, self.run.run_date, context_path)
        self.run.insight_status = (
            self._get_insight(summary)
            if self.options.language_model
            else "not_configured"
        )
        logger.info(
            "The insight of %s is %s", self.run.run_date, self.run.insight_status
        )
        return context_path

    def _get_insight(self, summary: Summary) -> str:
        model = self.options.language_model
        concurrency = self.options.model_concurrency
        insight_df = generate_insights(
            summary, self.run.run_date, model, concurrency=concurrency
        )
        get_insight_log(self.warehouse).append(insight_df)
        insight = insight_df.first()
        for key in INSIGHT_KEYS:
            if insight[key] is not None:
                logger.info("%s: %s", key, insight[key])
        return insight.status

    def _with_retries(self, step: Callable[[], str]) -> str:
        for _ in range(self.options.retries):
            try:
                return step()
            except _Rejected:
                raise
            except Exception:
                logger.exception(
                    "The step %s failed and will be tried again", step.__name__
                )
                time.sleep(self.options.retry_delay_seconds)
        return step()

    def _save(self) -> None:
        _get_journal_manifest(self.warehouse).write(asdict(self.run))
