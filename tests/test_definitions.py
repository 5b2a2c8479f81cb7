"""Check each query against its reference SQL definition."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.comparing import assert_tables_equal, connect
from tests.jumble import generate_random_source
from tillbook.definitions import list_definition_names, build_sql
from tillbook.queries import PACKAGES, discover_queries

QUERIES = {
    name: query
    for name, query in discover_queries(*PACKAGES).items()
    if name in list_definition_names()
}
CASES = [
    *(("jumbled", name) for name in QUERIES),
    *(("generated", name) for name in discover_queries("plans")),
]


@pytest.fixture(scope="module")
def source_dirs(data_dir, tmp_path_factory) -> dict[str, str]:
    random_source_dir = generate_random_source(seed=1).write(
        tmp_path_factory.mktemp("jumbled")
    )
    return {"jumbled": random_source_dir, "generated": str(data_dir / "sf0.01")}


@pytest.fixture(scope="module")
def results(request, spark, source_dirs) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single query leaves most cores idle."""

    def run_query(source: str, name: str) -> pa.Table:
        return QUERIES[name](spark, source_dirs[source]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["source"], case["name"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("source", "name"), CASES)
def test_query_matches_reference_sql(results, source_dirs, source, name):
    connection = connect(source_dirs[source])
    assert (
        assert_tables_equal(
            results[source, name].result(),
            connection.sql(build_sql(name)).to_arrow_table(),
        )
        > 0
    )
