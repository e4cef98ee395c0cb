"""Stock balances are split by the rules that their documents carry."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from ledgerline import config as C
from ledgerline.plans import allocation


@pytest.mark.parametrize("job,stock_class,measure", [
    (allocation.inventory_allocation, C.CLASS_INVENTORY, "amt_3y_plus"),
    (allocation.in_transit_allocation, C.CLASS_IN_TRANSIT, "order_amount")])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stock_follows_its_own_rules(spark, request, folder, job, stock_class, measure):
    root = request.getfixturevalue(folder)
    stock = pd.read_parquet(os.path.join(root, "stock_docs.parquet"))
    stock = stock[(stock["class"] == stock_class) & stock.unique_lvl.notna() & ~stock.unique_lvl.str.contains("无归属", na=False)]
    want = []
    for doc in stock.itertuples():
        amount = getattr(doc, measure)
        for rate in [1] if doc.rules is None else [rule["rate"] for rule in doc.rules]:
            want.append((doc.source_no, None if amount is None else round(float(amount * rate), 2)))
    found = [(r.source_no, None if r[measure] is None else round(float(r[measure]), 2)) for r in job(spark, root).collect()]
    assert len(found) > len(stock) > 0 and sorted(found, key=str) == sorted(want, key=str)
