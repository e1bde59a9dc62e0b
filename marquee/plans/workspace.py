"""Lazily derived tables of one data folder, shared by the jobs that read it.

A ``Workspace`` builds each derived table once per job. With ``materialize``
on, stage outputs (clean lines, hourly tables, weighted baskets) are
written to the session's shared checkpoint folder: later stages then
start from the written table instead of re-planning and re-running the chain,
and a lost executor re-reads that table instead of the raw exports.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.sizing import bounded_values
from marquee.operators import cleaning, hourly, mining, segments
from marquee.session import cut, read_if_exists
from marquee.settings import FOLDERS, RuleParams
from marquee.sources import workbooks as wb
from marquee.sources.tables import read_table


_SHARED: dict = {}
# Workspaces that a session keeps; their plans take memory of the driver.
KEPT_WORKSPACES = 2


RAW_TABLES = ("ledger_rows", "session_rows", "plan_rows", "context_requests")


def _data_version(spark: SparkSession, data_dir: str) -> tuple:
    """What tells a later state of the raw tables from this one: their files' number, sizes and times.

    Spark lists the files, so this works wherever the tables can be read from.
    """
    files = read_if_exists(spark, f"{data_dir}/{{{','.join(RAW_TABLES)}}}.parquet", "binaryFile")
    if files is None:
        return ()
    return tuple(files.agg(F.count("*"), F.sum("length"), F.max("modificationTime"),
                           F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


class Workspace:
    @classmethod
    def shared(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        """The workspace of ``data_dir`` for this session, reused while the raw tables are unchanged."""
        key = (id(spark), data_dir)
        version = _data_version(spark, data_dir)
        hit = _SHARED.get(key)
        if hit is None or hit[0] != version:
            hit = (version, cls(spark, data_dir))
            _SHARED.pop(key, None)
            while len(_SHARED) >= KEPT_WORKSPACES:
                _SHARED.pop(next(iter(_SHARED)))
            _SHARED[key] = hit
        return hit[1]

    @staticmethod
    def forget() -> None:
        """Drop every shared workspace (their checkpoints stay until the folder is cleaned)."""
        _SHARED.clear()

    def __init__(self, spark: SparkSession, data_dir: str, materialize: bool = True,
                 rule_params: RuleParams | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.materialize = materialize
        self.rule_params = rule_params or RuleParams()

    def _keep(self, df: DataFrame) -> DataFrame:
        return cut(df) if self.materialize else df

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # --- raw exports -------------------------------------------------------------------------
    @cached_property
    def ledger_rows(self) -> DataFrame:
        return self.table("ledger_rows")

    @cached_property
    def session_rows(self) -> DataFrame:
        return self.table("session_rows")

    @cached_property
    def plan_rows(self) -> DataFrame:
        return self.table("plan_rows")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("context_requests")

    @cached_property
    def workbooks(self) -> DataFrame:
        return self._keep(wb.discover_workbooks(self.ledger_rows, self.session_rows, self.plan_rows))

    # --- basket side ---------------------------------------------------------------------------
    @cached_property
    def sales_ledger(self) -> DataFrame:
        return wb.read_sales_ledger(self.ledger_rows, self.workbooks, FOLDERS)

    @cached_property
    def unpriced_sales(self) -> DataFrame:
        """Parsed lines before pricing, kept so the price cascade reads them once."""
        return self._keep(cleaning.sales_lines_unpriced(self.sales_ledger))

    @cached_property
    def priced_sales(self) -> DataFrame:
        return cleaning.impute_prices(self.unpriced_sales)

    @cached_property
    def clean_sales(self) -> DataFrame:
        return self._keep(cleaning.select_clean_lines(self.priced_sales))

    @cached_property
    def merged_sales(self) -> DataFrame:
        """What the hourly tables are made of; the clean lines themselves are not written for it."""
        return self._keep(hourly.merged_lines(cleaning.select_clean_lines(self.priced_sales)))

    @cached_property
    def screenings(self) -> DataFrame:
        named = wb.read_screenings(self.session_rows, self.workbooks, FOLDERS)
        return self._keep(cleaning.clean_screenings(named))

    @cached_property
    def expanded(self) -> DataFrame:
        return hourly.expand_occupancy(self.screenings)

    @cached_property
    def plan_expanded(self) -> DataFrame:
        """The planned screenings by the hours their audience is in the house."""
        named = wb.read_screenings(self.plan_rows, self.workbooks, ("plan",))
        return hourly.expand_occupancy(self._keep(cleaning.clean_screenings(named)))

    @cached_property
    def basket_items(self) -> DataFrame:
        return self._keep(hourly.basket_items(self.merged_sales))

    @cached_property
    def hourly_sales(self) -> DataFrame:
        return self._keep(hourly.hourly_sales(self.merged_sales))

    @cached_property
    def occupancy(self) -> DataFrame:
        return self._keep(hourly.hourly_occupancy(self.expanded))

    @cached_property
    def segments(self) -> DataFrame:
        return self._keep(hourly.basket_segments(self.expanded))

    @cached_property
    def baskets(self) -> DataFrame:
        return self._keep(hourly.basket_dataset(self.hourly_sales, self.occupancy))

    def baskets_of(self, folder: str) -> DataFrame:
        return self.baskets.where(F.col("folder") == folder)

    def items_of(self, folder: str) -> DataFrame:
        return self.basket_items.where(F.col("folder") == folder)

    def segments_of(self, folder: str) -> DataFrame:
        return self.segments.where(F.col("folder") == folder)

    # --- segments and contexts -----------------------------------------------------------------
    @cached_property
    def product_classes(self) -> DataFrame:
        return self._keep(segments.product_classes(self.merged_sales.where(cleaning.folder_of(F.col("source_file")) == "train")))

    def recency(self, enabled: bool = True) -> DataFrame:
        return segments.recency_weights(self.baskets_of("train"), enabled)

    @cached_property
    def catalog(self) -> DataFrame:
        return segments.segment_catalog(self.segments_of("train"), self.baskets_of("train"),
                                        self.rule_params.segment_min_baskets)

    @cached_property
    def contexts(self) -> DataFrame:
        return segments.contexts(self.requests)

    @cached_property
    def context_ids(self) -> list:
        return bounded_values(self.requests, "context_id")

    @cached_property
    def _filter(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        sel, res, status = segments.filter_context(self.requests, self.baskets, self.segments)
        return self._keep(sel), self._keep(res), self._keep(status)

    @property
    def selection(self) -> DataFrame:
        return self._filter[0]

    def selection_of(self, folder: str) -> DataFrame:
        return self.selection.where(F.col("folder") == folder)

    @property
    def resolution(self) -> DataFrame:
        return self._filter[1]

    def status_of(self, folder: str) -> DataFrame:
        return self._filter[2].where(F.col("folder") == folder)

    # --- mining -----------------------------------------------------------------------------------
    @cached_property
    def contents(self) -> DataFrame:
        return self._keep(mining.basket_contents(self.items_of("train")))

    def weighted(self, recency: bool = True) -> DataFrame:
        return mining.weighted_baskets(self.selection_of("train"), self.contents,
                                       self.recency(recency), self.rule_params.weight_cap)

    @cached_property
    def weighted_default(self) -> DataFrame:
        return self._keep(self.weighted(self.rule_params.recency))

    @cached_property
    def itemsets(self) -> DataFrame:
        p = self.rule_params
        return mining.frequent_itemsets(self.weighted_default, ["context_id"], p.min_support, p.max_len)

    @cached_property
    def rules(self) -> DataFrame:
        p = self.rule_params
        return self._keep(mining.association_rules(self.itemsets, ["context_id"], p.min_confidence, p.min_lift))

    @cached_property
    def segment_rules(self) -> DataFrame:
        return mining.segment_rules(self.weighted_default, self.segments_of("train"), self.catalog,
                                    self.rule_params)

    def everyone(self, folder: str) -> DataFrame:
        """All baskets of a folder as the selection of one context without criteria, numbered 0."""
        return self.baskets_of(folder).select(F.lit(0).cast("long").alias("context_id"), "site", "timestamp")

    @cached_property
    def overall_segment_rules(self) -> DataFrame:
        """Pair rules of each catalogued segment over all training baskets."""
        p = self.rule_params
        weighted = self._keep(mining.weighted_baskets(self.everyone("train"), self.contents, self.recency(p.recency), p.weight_cap))
        rules = mining.segment_rules(weighted, self.segments_of("train"), self.catalog, p)
        return self._keep(rules.drop("context_id"))

    @cached_property
    def targets(self) -> DataFrame:
        return self.contexts.select(F.col("target").alias("target_class")).distinct()

    def global_rules(self, recency: bool, min_lift: float) -> DataFrame:
        """Rules over all training baskets, independent of the requested contexts."""
        p = self.rule_params
        weighted = mining.weighted_baskets(self.everyone("train"), self.contents, self.recency(recency),
                                           p.weight_cap).drop("context_id")
        sets = mining.frequent_itemsets(weighted, [], p.min_support, p.max_len)
        return mining.association_rules(sets, [], p.min_confidence, min_lift)

    # --- recommendation ---------------------------------------------------------------------------
    @cached_property
    def standin_vectors(self) -> DataFrame:
        from marquee.operators import recommend
        return self._keep(recommend.standin_item_vectors(self.selection_of("train"), self.items_of("train"),
                                                         self.segments_of("train"), self.product_classes))

    @cached_property
    def product_counts(self) -> DataFrame:
        return self._keep(segments.product_basket_counts(self.selection_of("train"), self.items_of("train"),
                                                         self.product_classes, self.context_ids))

    # --- forecast side ------------------------------------------------------------------------------
    def positional(self, folders=("train",)) -> DataFrame:
        return wb.read_ledger_positional(self.ledger_rows, self.workbooks, folders)

    @cached_property
    def forecast_ledger(self) -> DataFrame:
        return self._keep(cleaning.clean_forecast_ledger(self.positional(("train",))))

    @cached_property
    def train_schedule(self) -> DataFrame:
        return self._keep(cleaning.clean_forecast_schedule(wb.read_schedule_table(self.session_rows, ("train",))))

    @cached_property
    def plan_schedule(self) -> DataFrame:
        return self._keep(cleaning.clean_forecast_schedule(wb.read_schedule_table(self.plan_rows)))

    @cached_property
    def train_run_hours(self) -> DataFrame:
        from marquee.operators import forecast
        return forecast.expand_run_hours(self.train_schedule)

    @cached_property
    def plan_run_hours(self) -> DataFrame:
        from marquee.operators import forecast
        return forecast.expand_run_hours(self.plan_schedule)

    @cached_property
    def train_features(self) -> DataFrame:
        from marquee.operators import forecast
        return self._keep(forecast.schedule_features(self.train_run_hours))

    @cached_property
    def plan_features(self) -> DataFrame:
        from marquee.operators import forecast
        return self._keep(forecast.schedule_features(self.plan_run_hours))

    @cached_property
    def hour_revenue(self) -> DataFrame:
        from marquee.operators import forecast
        return forecast.ledger_hour_revenue(self.forecast_ledger)

    @cached_property
    def class_demand(self) -> DataFrame:
        from marquee.operators import forecast
        return self._keep(forecast.class_demand(self.forecast_ledger))

    @cached_property
    def demand_summary(self) -> DataFrame:
        from marquee.operators import forecast
        return forecast.demand_summary(self.forecast_ledger)

    @cached_property
    def revenue_frame(self) -> DataFrame:
        from marquee.operators import forecast
        return self._keep(forecast.revenue_frame(self.train_features, self.hour_revenue))

    @cached_property
    def demand_frame(self) -> DataFrame:
        from marquee.operators import forecast
        return self._keep(forecast.demand_frame(self.revenue_frame, self.demand_summary))

    @cached_property
    def demand_classes(self) -> list:
        return bounded_values(self.class_demand, "item_class")

    @cached_property
    def plan_hours(self) -> DataFrame:
        from marquee.operators import forecast
        return forecast.hour_frame(self.plan_features)

    @cached_property
    def standin_predictions(self) -> DataFrame:
        from marquee.operators import forecast
        return self._keep(forecast.standin_predictions(self.revenue_frame, self.demand_frame, self.class_demand,
                                                       self.plan_hours, self.demand_classes))

    @cached_property
    def residuals(self) -> DataFrame:
        from marquee.operators import forecast
        return self._keep(forecast.residuals(self.standin_predictions, self.revenue_frame, self.demand_frame,
                                             self.class_demand))

    @cached_property
    def product_share(self) -> DataFrame:
        from marquee.operators import forecast
        return self._keep(forecast.product_share(self.forecast_ledger))

    @cached_property
    def interactions(self) -> DataFrame:
        from marquee.operators import recommend
        return self._keep(recommend.interactions(self.selection_of("train"), self.items_of("train"),
                                                 self.recency(self.rule_params.recency), self.product_classes))
