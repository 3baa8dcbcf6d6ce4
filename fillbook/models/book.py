"""A brokerage's five raw tables, and the models derived from them."""

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from fillbook.functions.rules import DEFAULT_RULES, Rules
from fillbook.models import customers, risk, staging, volume
from fillbook.sources.parquet import read_input


class Book:
    """Wires the models to their inputs. Every model is a lazy DataFrame; nothing is materialized.

    ``read_table`` returns a raw table by name, for example ``warehouse.table`` or ``spark.table``.
    """

    def __init__(
        self, read_table: Callable[[str], DataFrame], rules: Rules = DEFAULT_RULES
    ):
        self.raw = cache(read_table)
        self.rules = rules

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Book":
        """Create a book that reads its raw tables from the Parquet inputs in ``folder``."""
        return cls(lambda name: read_input(spark, folder, name))

    @cached_property
    def users(self) -> DataFrame:
        return staging.clean_users(self.raw("raw_users"))

    @cached_property
    def instruments(self) -> DataFrame:
        return staging.clean_instruments(self.raw("raw_instruments"))

    @cached_property
    def trades(self) -> DataFrame:
        return staging.clean_trades(self.raw("raw_trades"))

    @cached_property
    def transactions(self) -> DataFrame:
        return staging.clean_transactions(self.raw("raw_transactions"))

    @cached_property
    def risk_events(self) -> DataFrame:
        return staging.clean_risk_events(self.raw("raw_risk_events"))

    @cached_property
    def fills(self) -> DataFrame:
        return staging.filter_filled_trades(self.trades)

    @cached_property
    def trading_volume(self) -> DataFrame:
        return volume.trading_volume(self.fills, self.instruments)

    @cached_property
    def customer_activity(self) -> DataFrame:
        return customers.customer_activity(self.fills, self.users, self.transactions)

    @cached_property
    def customer_mart(self) -> DataFrame:
        return customers.customer_mart(
            self.fills, self.users, self.transactions, self.risk_events, self.rules
        )

    @cached_property
    def risk_mart(self) -> DataFrame:
        return risk.risk_mart(self.risk_events, self.users, self.fills, self.rules)
