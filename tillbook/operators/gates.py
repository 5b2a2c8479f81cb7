"""Load gates: a closure with no data for a gated module produces no rows in that module or any later one."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.keys import CLOSURE
from tillbook.operators.relational import join_sparse, union_all
from tillbook.parameters import Module

# Gated modules in load order, each mapped to the flag column that marks a closure as passing its gate.
GATE_FLAGS = {
    Module.SALES: "has_sale",
    Module.PAYMENTS: "has_payment",
    Module.DEPOSITS: "has_deposit",
}


def evaluate_gates(
    closures: DataFrame, passing_rows: Mapping[Module, DataFrame]
) -> DataFrame:
    """Return each closure with a flag per gate and `stopped_at`, the first module whose gate it fails.

    Args:
        closures: The closures to evaluate.
        passing_rows: For each applicable gate, rows containing the keys of the closures that pass it.
    """
    flags = {
        module: flag for module, flag in GATE_FLAGS.items() if module in passing_rows
    }
    flagged_dfs = [
        passing_rows[module].select(*CLOSURE, F.lit(True).alias(flag))
        for module, flag in flags.items()
    ]
    failures = [
        F.when(F.count(flag) == 0, module.value) for module, flag in flags.items()
    ]
    return (
        union_all([closures.select(*CLOSURE), *flagged_dfs])
        .groupBy(*CLOSURE)
        .agg(
            *((F.count(flag) > 0).alias(flag) for flag in flags.values()),
            F.coalesce(*failures, F.lit(None).cast("string")).alias("stopped_at"),
        )
    )


def get_required_gates(module: Module, selected: Collection[Module]) -> list[Module]:
    """Return the selected modules whose gates a closure must pass to produce rows in `module`."""
    load_order = list(Module)
    return [
        gate
        for gate in load_order[: load_order.index(module) + 1]
        if gate in GATE_FLAGS and gate in selected
    ]


def filter_by_gates(
    df: DataFrame, gate_results: DataFrame, gates: Collection[Module]
) -> DataFrame:
    """Drop the rows of closures that `evaluate_gates` stopped at any of `gates`. Few rows are shuffled."""
    failed = gate_results.filter(
        F.col("stopped_at").isin(*(gate.value for gate in gates))
    )
    return join_sparse(df, failed.select(*CLOSURE), CLOSURE, "left_anti")
