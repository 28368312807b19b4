"""Test the physical plan properties that determine scalability."""

import re

import pytest

from riskloom.plans import all_plans
from riskloom.sources import tables


def get_physical_plan(spark, data_dir, name, capsys):
    all_plans()[name](spark, data_dir).explain("formatted")
    return capsys.readouterr().out


def parse_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scoring_uses_one_shuffle_one_sort_and_no_python_udfs(
    spark, sample_dir, capsys
):
    operators = parse_operators(
        get_physical_plan(spark, sample_dir, "score_transactions", capsys)
    )
    assert [operators.count(name) for name in ("Scan", "Exchange", "Sort")] == [1, 1, 1]
    assert not [
        operator
        for operator in operators
        if re.search("Python|Arrow|Pandas|Join", operator)
    ]


def test_arrival_order_adds_one_python_pass_but_no_shuffle(spark, sample_dir, capsys):
    operators = parse_operators(
        get_physical_plan(spark, sample_dir, "score_arrival_order", capsys)
    )
    assert [operators.count(name) for name in ("Exchange", "Sort", "MapInArrow")] == [
        1,
        1,
        1,
    ]


@pytest.mark.parametrize(
    "name", ["account_risk_profile", "rule_change_whatif", "unseen_country"]
)
def test_downstream_steps_reuse_account_partitioning(spark, sample_dir, capsys, name):
    assert (
        parse_operators(get_physical_plan(spark, sample_dir, name, capsys)).count(
            "Exchange"
        )
        == 1
    )


def test_reports_prune_columns_and_push_down_filters(spark, sample_dir, capsys):
    plan = get_physical_plan(spark, sample_dir, "fraud_by_country", capsys)
    scanned_cols = set(re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1]))
    assert scanned_cols == {
        "seq",
        "account_id",
        "amount",
        "country",
        "latitude",
        "longitude",
        "timestamp_ms",
    }
    assert "IsNotNull(account_id)" in re.search(r"PushedFilters: (.*)", plan)[1]


def test_each_payload_is_parsed_once_unless_it_has_an_error(spark, sample_dir, capsys):
    plan = get_physical_plan(spark, sample_dir, "parse_raw_messages", capsys)
    assert plan.count("from_json") == 2
    assert re.search(r"isnull\(_error#\d+\) OR isnull\(from_json", plan)


@pytest.mark.parametrize(
    "name",
    [
        "score_transactions",
        "score_arrival_order",
        "rule_change_whatif",
        "personal_amount_outliers",
    ],
)
def test_hot_accounts_add_no_extra_table_scan(
    spark, sample_dir, small_slices, capsys, name
):
    plan = get_physical_plan(spark, sample_dir, name, capsys)
    assert "_slice" in plan and plan.count("transactions.parquet") == 1


@pytest.mark.parametrize("name", ["score_transactions", "score_arrival_order"])
def test_hot_accounts_are_partitioned_by_slice(
    spark, sample_dir, small_slices, capsys, name
):
    plan = get_physical_plan(spark, sample_dir, name, capsys)
    shuffles = re.findall(r"Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan)
    payment_shuffles = [
        partitioning
        for columns, partitioning in shuffles
        if "transaction_id" in columns
    ]
    assert len(payment_shuffles) == 1
    assert re.match(r"hashpartitioning\(account_id#\d+, _slice#", payment_shuffles[0])
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "SortMergeJoin"} & set(
        parse_operators(plan)
    )


def test_only_small_topics_are_repartitioned_for_parsing(
    spark, sample_dir, capsys, monkeypatch
):
    assert "Exchange" in parse_operators(
        get_physical_plan(spark, sample_dir, "parse_raw_messages", capsys)
    )
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 1)
    assert "Exchange" not in parse_operators(
        get_physical_plan(spark, sample_dir, "parse_raw_messages", capsys)
    )
