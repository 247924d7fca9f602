"""Publishing the stored tables and answering requests from the parts that hold them."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from basketry.plans.common import shop_log
from basketry.plans.serving import answers_from_store, publish_serving_tables
from basketry.sources.store_layout import StoredTables


def test_requests_open_only_the_parts_they_need(spark, folder_small, tmp_path):
    store = str(tmp_path / "store")
    log = shop_log(spark, folder_small)
    rows = publish_serving_tables(spark, log, log, store, part_rows=20)
    tables = StoredTables(spark, store)
    profiles = {r.user_id: r.top_products for r in tables.read("user_profiles").collect()}
    assert rows["user_profiles"] == len(profiles)
    user, product = max(profiles), profiles[max(profiles)][0].product_id
    requests = spark.createDataFrame(
        [(1, " Recommend", user, None), (2, "discount", user, product), (3, "interested_users", None, product),
         (4, "discount", None, product), (5, "other", user, product)],
        "request_id long, kind string, user_id string, product_id string")
    want = sorted(map(str, answers_from_store(spark, requests, store).collect()))
    assert len(want) >= 3 + len(profiles[user]) - 1

    # Parts without a requested id are made unreadable: no answer may need them.
    kept = {name: {r[0].split("key_part=")[1].split("/")[0] for r in
                   tables.holding(name, requests.select(key)).select(F.input_file_name()).distinct().collect()}
            for name, key in (("user_profiles", "user_id"), ("product_fans", "product_id"))}
    broken = 0
    for name, parts in kept.items():
        assert len(parts) == 1
        for path in glob.glob(f"{store}/{name}/*/key_part=*/part-*"):
            if os.path.dirname(path).split("=")[1] not in parts:
                with open(path, "wb") as file:
                    file.write(b"made-up damage")
                broken += 1
    assert broken > 10
    assert sorted(map(str, answers_from_store(spark, requests, store).collect())) == want
