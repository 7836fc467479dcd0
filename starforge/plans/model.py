"""The whole retail model over one set of raw extracts, built lazily.

``RetailModel`` wires raw tables, cleaning steps, dimensions and facts
together once, so jobs that need several of them share one plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_sources
from . import retail, warehouse


class RetailModel:
    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], run_date: dt.date = retail.DEFAULT_RUN_DATE,
                 inventory_dates: Sequence[dt.date] = warehouse.DEFAULT_INVENTORY_DATES):
        self.spark = spark
        self.raw = raw
        self.run_date = run_date
        self.inventory_dates = tuple(inventory_dates)

    @classmethod
    def from_path(cls, spark: SparkSession, root: str, **kwargs) -> "RetailModel":
        return cls(spark, read_sources(spark, root), **kwargs)

    @cached_property
    def cleaned(self) -> dict[str, tuple[DataFrame, DataFrame]]:
        builders = retail.cleaners(self.spark, self.raw, self.run_date)
        # An order has several lines, so its customer and address are resolved before they are looked up.
        resolved = retail.cleaners(self.spark, retail.LazyCleaned({t: (lambda t=t: self.raw[t]) for t in self.raw} | {
            "shop_orders": lambda: warehouse.resolve_orders(self.raw["shop_orders"], self.dims)}), self.run_date)
        return retail.LazyCleaned(builders | {"sales": resolved["sales"]})

    def accepted(self, dataset: str) -> DataFrame:
        return self.cleaned[dataset][0]

    @cached_property
    def dims(self) -> "ModelDimensions":
        return ModelDimensions(self)

    @cached_property
    def calendar(self) -> DataFrame:
        return warehouse.build_calendar(self.spark)

    @cached_property
    def facts(self) -> dict[str, tuple[DataFrame, DataFrame]]:
        return retail.LazyCleaned(warehouse.fact_loaders(self.cleaned, self.dims, self.raw["shop_products"],
                                                         self.inventory_dates))

    def fact(self, table: str) -> DataFrame:
        return self.facts[table][0]

    @cached_property
    def bridge(self) -> tuple[DataFrame, DataFrame]:
        return warehouse.load_bridge(self.accepted("product_tag"), self.dims.tag, self.dims.product)


class ModelDimensions:
    """The model's dimensions, each built on first use (same attributes as ``warehouse.Dimensions``)."""

    first_key = warehouse.Dimensions.first_key
    last_key = warehouse.Dimensions.last_key

    def __init__(self, model: RetailModel):
        self._m = model

    @cached_property
    def customer(self) -> DataFrame:
        return self._m.accepted("customer")

    @cached_property
    def seller(self) -> DataFrame:
        return self._m.accepted("seller")

    @cached_property
    def geography(self) -> DataFrame:
        return self._m.accepted("geography")

    @cached_property
    def coupon(self) -> DataFrame:
        return self._m.accepted("coupon")

    @cached_property
    def tag(self) -> DataFrame:
        return self._m.accepted("tag")

    @cached_property
    def carrier(self) -> DataFrame:
        return warehouse.carrier_members(self._m.accepted("shipment")).select("carrier_name")

    @cached_property
    def product(self) -> DataFrame:
        return warehouse.product_versions(self._m.accepted("product"))

    @cached_property
    def labels(self) -> dict[str, DataFrame]:
        return warehouse.label_dimensions(self._m.spark)
