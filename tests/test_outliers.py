"""Implausible quantities on small rows, where one row decides a month or doesn't."""

import datetime

from sales_signals.operators.outliers import implausible_quantities


def test_which_rows_decide(spark):
    month = lambda m: datetime.date(2019, m, 5)
    usual = [(1, "A", month(1), 2), (1, "A", month(1), 0), (2, "B", month(1), -3), (2, "B", month(1), 3)]
    rows = [("a",) + r for r in usual * 20] + [
        ("wins alone", 2, "B", month(1), 151),
        ("at the limit", 1, "A", month(1), 100),
        ("wins beside it", 1, "A", month(2), 500), ("a", 1, "A", month(2), 4), ("a", 2, "B", month(2), 3),
        ("return", 1, "A", month(3), -300), ("a", 1, "A", month(3), 4), ("a", 2, "B", month(3), 3),
        ("no other row", 1, "A", month(4), 900),
        ("only row of its line", 1, "A", month(5), 900), ("a", 2, "B", month(5), -3),
        ("tie", 2, "B", month(6), 200), ("a", 2, "B", month(6), 2), ("a", 1, "A", month(6), 2),
    ]
    sales = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "row_num long, file_id string, ID_LINHA long, LINHA string, DATA_VENDA date, QTD_VENDA long")
    got = {r.file_id: (r.typical_qty, r.decides) for r in implausible_quantities(sales).collect()}
    assert got == {
        "wins alone": (3.0, True), "wins beside it": (2.0, False), "return": (2.0, True), "no other row": (2.0, False),
        "only row of its line": (2.0, True), "tie": (3.0, True),
    }
    assert implausible_quantities(sales.limit(0)).count() == 0
