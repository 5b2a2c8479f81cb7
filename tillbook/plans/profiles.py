"""Build the seven settlement fact tables for a load or report profile."""

from collections.abc import Collection, Iterable, Iterator, Mapping
from enum import StrEnum

from pyspark.sql import DataFrame

from tillbook.operators import guides
from tillbook.operators.gates import filter_by_gates, get_required_gates
from tillbook.operators.relational import union_all
from tillbook.operators.tenders import drop_net_zero_rounding
from tillbook.parameters import Module
from tillbook.plans.settlement import Settlement, Step

_MODULE_TABLES = {
    Module.SALES: ("sales_header", "sales_detail", "item_prices"),
    Module.PAYMENTS: ("tenders",),
    Module.ROUNDING: ("tenders",),
    Module.DEPOSITS: ("deposits",),
    Module.GUIDES: ("guide_header", "guide_detail"),
}

# The intermediate step in each module that is reused by multiple tables or gates.
_SHARED_STEPS: dict[Module, Step] = {
    Module.SALES: "sale_lines",
    Module.PAYMENTS: "paid",
    Module.DEPOSITS: "deposit_tickets",
    Module.GUIDES: "guide_items",
}
# When both steps are needed, they are computed in a single pass over the item scans.
_LINE_STEPS: set[Step] = {"sale_lines", "guide_items"}


class Profile(StrEnum):
    """Output profiles. All use the same calculations and differ only in their row filters."""

    # A closure with no sale lines, payments or deposits is excluded from that module and all later ones.
    LOAD = "load"
    # No rows are filtered out.
    UNGATED_LOAD = "ungated_load"
    # No gates apply, but cash rounding that nets to zero is dropped.
    REPORT = "report"


def get_fact_table_names(modules: Iterable[Module]) -> list[str]:
    """Return the names of the fact tables populated by the given modules."""
    return list(
        dict.fromkeys(name for module in modules for name in _MODULE_TABLES[module])
    )


class FactTables(Mapping[str, DataFrame]):
    """Lazy mapping of fact table names to DataFrames for a settlement's modules.

    The sources are joined once, on construction. Each table's plan is built on access, so concurrent
    writers do not block on each other's plans or on gates that their table does not need.
    When `only` selects a subset, all gates still apply, but lines used only by a gate are not materialized.
    """

    def __init__(
        self,
        settlement: Settlement,
        profile: Profile,
        only: Collection[str] | None = None,
    ):
        self.settlement = settlement
        self.profile = profile
        self._modules = settlement.parameters.modules
        self._names = [
            name
            for name in get_fact_table_names(self._modules)
            if only is None or name in only
        ]
        if len(set(self._modules) - {Module.DEPOSITS}) > 1:
            settlement.share("documents")
        steps = {
            step for module, step in _SHARED_STEPS.items() if module in self._modules
        }
        if "sale_lines" in steps and set(self._names).isdisjoint(
            _MODULE_TABLES[Module.SALES]
        ):
            steps = steps - {"sale_lines"} | {"selling_closures"}
        settlement.share(
            *(steps - _LINE_STEPS | {"all_lines"} if steps >= _LINE_STEPS else steps)
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def __getitem__(self, name: str) -> DataFrame:
        settlement = self.settlement
        builders = {
            "sales_header": lambda: self._admitted(
                Module.SALES, settlement.sales_header()
            ),
            # These two are derived from sale lines, so their closures already pass the sales gate.
            "sales_detail": settlement.sales_detail,
            "item_prices": settlement.item_prices,
            "tenders": self._tenders,
            "deposits": lambda: self._admitted(Module.DEPOSITS, settlement.deposits()),
            "guide_header": lambda: guides.guide_header(self._guide_items()),
            "guide_detail": lambda: guides.guide_detail(self._guide_items()),
        }
        if name not in self._names:
            raise KeyError(name)
        return builders[name]()

    def _tenders(self) -> DataFrame:
        tender_dfs = []
        if Module.PAYMENTS in self._modules:
            tender_dfs.append(self.settlement.payment_totals())
        if Module.ROUNDING in self._modules:
            rounding = self.settlement.rounding_totals()
            tender_dfs.append(
                drop_net_zero_rounding(rounding)
                if self.profile == Profile.REPORT
                else rounding
            )
        # Rounding has no gate of its own, so the same gates apply to payment and rounding rows.
        return self._admitted(Module.ROUNDING, union_all(tender_dfs))

    def _guide_items(self) -> DataFrame:
        # Apply gates first: an excluded guide with an ambiguous address must not fail the load.
        items = self.settlement.share("guide_items").guide_items
        return self.settlement.with_destinations(self._admitted(Module.GUIDES, items))

    def _admitted(self, module: Module, df: DataFrame) -> DataFrame:
        gates = (
            get_required_gates(module, self._modules)
            if self.profile == Profile.LOAD
            else []
        )
        return (
            filter_by_gates(df, self.settlement.share("verdicts").verdicts, gates)
            if gates
            else df
        )
