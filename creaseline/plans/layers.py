"""Persistent bronze, silver and gold namespaces, and the jobs that move data between them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from creaseline.gold.tables import GOLD_TABLES, build_gold_tables
from creaseline.ingest.csv_lines import LINE_KEY, load_lines
from creaseline.operators.relational import empty_like, union_all
from creaseline.plans.audit import compute_table_metrics
from creaseline.schemas import RAW_TABLES
from creaseline.silver.cleaning import SILVER_TABLES
from creaseline.sources.catalog import Namespace, run_concurrently
from creaseline.sources.scratch import materialize


@dataclass(frozen=True)
class Layers:
    """The three medallion namespaces, which may use different catalogs and storage locations.

    Bronze holds `bronze_matches` and `bronze_deliveries`. Jobs share state only through tables.
    """

    bronze: Namespace
    silver: Namespace
    gold: Namespace

    @classmethod
    def within(cls, target: Namespace) -> Layers:
        """Use `target` for bronze, `<target>_silver` for silver and `<target>_gold` for gold."""
        return cls(target, target.layer("silver"), target.layer("gold"))

    def rebuild(self, layer: str) -> None:
        """Rebuild all 'silver' or 'gold' tables from upstream, leaving other layers unchanged."""
        if layer == "silver":
            bronze_dfs = {
                entity: self.bronze.read(f"bronze_{entity}") for entity in SILVER_TABLES
            }
            self.silver.replace_all(
                {entity: SILVER_TABLES[entity](df) for entity, df in bronze_dfs.items()}
            )
        elif layer == "gold":
            silver_dfs = self.silver.read("deliveries"), self.silver.read("matches")
            self.gold.replace_all(
                build_gold_tables(*silver_dfs, GOLD_TABLES, materialize)
            )
        else:
            raise ValueError(f"Only 'silver' and 'gold' can be rebuilt, not {layer!r}")

    def start_bronze(self, entity: str, seed_df: DataFrame, lines: DataFrame) -> None:
        """Create a bronze table, if missing, from `seed_df` plus the lineage columns of `lines`."""
        if not self.bronze.has(f"bronze_{entity}"):
            lineage_df = empty_like(lines.select(LINE_KEY))
            self.bronze.replace(f"bronze_{entity}", union_all([lineage_df, seed_df]))

    def ingest(self, match_lines: DataFrame, delivery_lines: DataFrame) -> DataFrame:
        """Load landed lines into bronze or quarantine, then rebuild silver and gold.

        The load is idempotent, so the job can be rerun after a failure at any point. Returns the
        `layer`, `table_name`, `row_count` and `gold_total` of all seventeen stored tables.
        """
        lines_by_table = {
            "bronze_matches": match_lines,
            "bronze_deliveries": delivery_lines,
        }
        load_tasks = [
            partial(load_lines, lines_by_table[t], RAW_TABLES[t], self.bronze, t)
            for t in lines_by_table
        ]
        run_concurrently(self.bronze.spark, load_tasks)
        self.rebuild("silver")
        self.rebuild("gold")
        return self.measure(bronze="bronze_{}", quarantine="bronze_{}_rejected")

    def measure(self, **bronze_templates: str) -> DataFrame:
        """Compute metrics for the gold and silver tables and the bronze tables named by template."""
        tables = [("gold", name, self.gold.read(name)) for name in GOLD_TABLES]
        for entity in SILVER_TABLES:
            tables.append(("silver", entity, self.silver.read(entity)))
            for layer, template in bronze_templates.items():
                tables.append(
                    (layer, entity, self.bronze.read(template.format(entity)))
                )
        return union_all(compute_table_metrics(*table) for table in tables)
