"""Score a stream of housing blocks with a saved price model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.modelling import housing
from tallyhouse.plans.modelling.models import ModelStore
from tallyhouse.sources.files import join_path
from tallyhouse.streaming.base import StreamJob


class HousePricingJob(StreamJob):
    """Append one prediction per block. Spark's file sink commits each batch exactly once."""

    def __init__(self, blocks: DataFrame, model_path: str, folder: str):
        model = ModelStore(blocks.sparkSession, model_path).load()
        predictions = housing.price_blocks(blocks, model).select(
            "row_id",
            (F.col("kind") != "rejected").alias("scored"),
            "median_house_value",
            "predicted_value",
        )
        super().__init__(predictions, folder)
        self.table_path = join_path(folder, "table")

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.rows.schema).parquet(self.table_path)

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.format("parquet").option("path", self.table_path)
