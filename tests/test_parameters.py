from datetime import date
from decimal import Decimal

import pytest

from tillbook.parameters import Module, RunParameters


def test_defaults_to_all_modules_all_registers_current_date_and_standard_vat_rate():
    parameters = RunParameters()
    assert parameters.modules == tuple(Module)
    assert (parameters.stores, parameters.register, parameters.vat_rate) == (
        None,
        None,
        Decimal("0.19"),
    )
    assert parameters.first_day == parameters.last_day == date.today()


def test_modules_are_deduplicated_and_sorted_in_enum_order():
    assert RunParameters(modules=["GUIAS", "VENTAS", "GUIAS"]).modules == (
        Module.SALES,
        Module.GUIDES,
    )


def test_dates_and_rates_are_parsed_from_strings_and_numbers():
    parameters = RunParameters(first_day="20240229", last_day=20240301, vat_rate=0.2)
    assert (parameters.first_day, parameters.last_day) == (
        date(2024, 2, 29),
        date(2024, 3, 1),
    )
    assert parameters.vat_rate == Decimal("0.2")


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ({"modules": ["VENTAS", "ventas"]}, "unknown modules"),
        ({"modules": []}, "no module"),
        ({"first_day": "2024-03-05"}, "malformed day"),
        ({"first_day": "20240230"}, "malformed day"),
        ({"first_day": "20240306", "last_day": "20240305"}, "after last day"),
        ({"vat_rate": 19}, "fraction"),
        ({"vat_rate": "much"}, "not a number"),
    ],
)
def test_invalid_values_are_rejected(arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        RunParameters(**arguments)
