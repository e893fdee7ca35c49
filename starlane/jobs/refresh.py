"""Resumable three-phase pipeline from CSV sources to dashboard extracts."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.jobs.mining import mine, read_extracts
from starlane.jobs.source_audit import audit_sources
from starlane.jobs.star_build import build_stored_star, read_star, star_is_complete
from starlane.operators.audit import REPORT_SCHEMA, table_inventory
from starlane.sources import files
from starlane.sources.csv_files import DEFAULT_MANIFEST, detect_source_layouts
from starlane.sources.frames import union_by_name
from starlane.sources.parquet_files import read_parquet, write_table

log = logging.getLogger(__name__)

PHASES = ("audit", "star", "mining")


@dataclass(frozen=True)
class RefreshJob:
    """A single refresh run. Phases exchange data only through stored files.

    `run_dir` holds the audit report and a completion marker for each finished phase. Reuse the
    directory to resume a run, or pass a new one to start from scratch.
    """

    spark: SparkSession
    source_dir: str
    model_dir: str
    extract_dir: str
    run_dir: str

    def run(
        self,
        manifest: Mapping[str, str] = DEFAULT_MANIFEST,
        stop_after: str = PHASES[-1],
    ) -> list[str]:
        """Run the pending phases up to and including `stop_after` and return their names."""
        spark = self.spark
        pending = [
            p
            for p in PHASES[: PHASES.index(stop_after) + 1]
            if not self._is_finished(p)
        ]
        # The audit and star phases read the same files and share their layouts. Layouts are not
        # persisted because the files may be corrected before the run is resumed.
        layouts = (
            detect_source_layouts(spark, self.source_dir, manifest)
            if "audit" in pending
            else None
        )
        phase_runners = {
            "audit": lambda: write_table(
                audit_sources(spark, self.source_dir, manifest, layouts=layouts),
                self.run_dir,
                "audit_report",
            ),
            "star": lambda: build_stored_star(
                spark, self.source_dir, self.model_dir, manifest, layouts=layouts
            ),
            "mining": lambda: mine(spark, self.model_dir, self.extract_dir),
        }
        for phase in pending:
            log.info("Running phase %s", phase)
            phase_runners[phase]()
            files.write_text(spark, self._marker(phase), "")
        return pending

    def audit_report(self) -> DataFrame:
        """Read the report written by the audit phase."""
        return read_parquet(self.spark, REPORT_SCHEMA, f"{self.run_dir}/audit_report")

    def row_counts(self) -> DataFrame:
        """Return the row count for each output of each phase, as read from storage."""
        source_counts = self.audit_report().where(F.col("section") == "rows")
        inventories = {
            "audit": source_counts.withColumnsRenamed(
                {"item": "table_name", "total": "row_count"}
            ),
            "star": table_inventory(read_star(self.spark, self.model_dir).tables()),
            "mining": table_inventory(read_extracts(self.spark, self.extract_dir)),
        }
        counts = union_by_name(
            df.withColumn("phase", F.lit(phase)) for phase, df in inventories.items()
        )
        return counts.select(
            "phase", F.col("table_name").alias("output_name"), "row_count"
        )

    def _marker(self, phase: str) -> str:
        return f"{self.run_dir}/{phase}.finished"

    def _is_finished(self, phase: str) -> bool:
        has_marker = files.exists(self.spark, self._marker(phase))
        return has_marker and (
            phase != "star" or star_is_complete(self.spark, self.model_dir)
        )
