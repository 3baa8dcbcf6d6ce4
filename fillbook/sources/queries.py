"""CSV jobs that read from a folder of Parquet inputs. ``csv_records`` stores delivered files, one row per record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillbook.operators.frames import union_all
from fillbook.schemas import ENTITIES, TRADES
from fillbook.sources.csv_types import list_validation_errors, split_records
from fillbook.sources.parquet import read_input
from fillbook.sources.warehouse import Warehouse
