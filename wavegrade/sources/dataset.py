"""Reader for a directory of input tables, with one Parquet file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wavegrade import schemas


@dataclass(frozen=True)
class Dataset:
    """Read input tables with explicit schemas, so query planning opens no files."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def samples(self) -> DataFrame:
        """Read the stored samples."""
        return self._read(schemas.SAMPLES_TABLE, schemas.SAMPLES_SCHEMA)

    def delivery(self) -> DataFrame:
        """Read the incoming delivery with its source schema, which is validated during ingestion."""
        return self.spark.read.parquet(f"{self.folder}/incoming_samples.parquet")

    def readings(self) -> DataFrame:
        """Read the analog voltages that have not been digitized yet."""
        return self._read("analog_readings", schemas.READINGS_SCHEMA)

    def register(self) -> DataFrame:
        """Read the channel registry."""
        return self._read("adc_channels", schemas.CHANNEL_REGISTRY_SCHEMA)

    def quality_limits(self) -> DataFrame:
        """Read the history of per-series grading threshold overrides."""
        return self._read("quality_limits", schemas.QUALITY_LIMITS_SCHEMA)

    def maintenance_periods(self) -> DataFrame:
        """Read the device maintenance periods."""
        return self._read("maintenance_periods", schemas.MAINTENANCE_PERIODS_SCHEMA)

    def alert_rules(self) -> DataFrame:
        """Read the alert rules for window metrics."""
        return self._read("alert_rules", schemas.ALERT_RULES_SCHEMA)
