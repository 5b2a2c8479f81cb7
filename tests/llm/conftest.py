import pytest


@pytest.fixture(autouse=True)
def few_partitions(set_option) -> None:
    """Use a few shuffle partitions to check partition independence without starting a Python worker per core."""
    set_option("spark.sql.shuffle.partitions", "3")
