"""Access to a data folder's input tables and the derived views shared by queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeway.operators.decode import decode_readings, filter_topic, valid_readings
from gaugeway.operators.encode import flatten_requests
from gaugeway.operators.merge import merged_requests
from gaugeway.operators.sessions import subscriber_sessions
from gaugeway.session import spread
from gaugeway.sources.inputs import read_table, table_path


@dataclass(frozen=True)
class DataFolder:
    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        return table_path(self.data_dir, table)

    def table(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def messages(self) -> DataFrame:
        """Return the message log, partitioned across all cores for decoding."""
        return spread(self.table("broker_messages"), "seq")

    def decoded(self) -> DataFrame:
        """Decode each subscribed message into a reading or an error, without filling defaults."""
        return decode_readings(filter_topic(self.messages()))

    def valid_readings(self) -> DataFrame:
        return valid_readings(self.messages())

    def requests(self) -> DataFrame:
        """Return the structured gateway requests, flattened."""
        return flatten_requests(self.table("gateway_requests"))

    def merged_requests(self) -> DataFrame:
        """Return all requests accepted by gateways, from both structured and binary records."""
        return merged_requests(
            self.table("gateway_requests"), self.table("wire_requests")
        )

    def sessions(self) -> DataFrame:
        return subscriber_sessions(self.table("subscriber_actions"))
