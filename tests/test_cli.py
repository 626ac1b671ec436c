"""End-to-end CLI tests, from argument parsing to stored results."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from millrace.cli import build_parser, main
from millrace.plans.quakes.feed import HEADER
from millrace.plans.sensors.cleaning import READING_COLUMNS
from millrace.plans.shop.collections import COLLECTIONS
from millrace.plans.shop.store import Shop
from millrace.sources.datasets import load_table
from tests.shop_documents import make_inbox_df, make_product, make_updates_df
from tests.support import get_data_dir, utc


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, with ``~`` expanded to ``tmp_path``, and returns its stdout."""

    def run_command(command: str) -> str:
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def arrived(tmp_path):
    """Provide a function that copies a table from the smallest dataset into ``~/arrivals``."""
    (tmp_path / "arrivals").mkdir()
    return lambda table: shutil.copy(
        Path(get_data_dir("sf0.001")) / f"{table}.parquet", tmp_path / "arrivals"
    )


def test_options_are_typed_and_required():
    parse = build_parser().parse_args
    assert parse("expire-carts --shop s --clock 2026-05-01".split()).clock == utc(
        2026, 5, 1
    )
    quake_args = (
        "load-quakes --feed f --lake l --warehouse w --start 2026-03-20".split()
    )
    assert parse([*quake_args, "--end", "2026-03-21"]).end == date(2026, 3, 21)
    with pytest.raises(SystemExit):
        parse(quake_args)


def test_sensor_commands(run, tmp_path, arrived):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "2026-02-12.csv").write_text(
        f"{','.join(READING_COLUMNS)}\nR1,S1,Lab,20,40,ok,2026-02-12"
    )
    assert "loaded" in run("load-sensors --deliveries ~/in --warehouse ~/warehouse")
    with pytest.raises(SystemExit, match="database.url"):
        run("publish-sensors --warehouse ~/warehouse")
    arrived("sensor_readings")
    run("stream-sensors --arrivals ~/arrivals --location ~/live")
    assert (tmp_path / "live" / "site_daily").is_dir()


def test_quake_commands(run, tmp_path, arrived):
    (tmp_path / "2026-03-20.csv").write_text(f"{','.join(HEADER)}\n2026-03-20,,,,4.25")
    options = "--feed ~/{start}.csv --lake ~/lake --warehouse ~/warehouse --start 2026-03-20 --end 2026-03-22"
    assert "backfilled" in run(f"backfill-quakes {options}")
    assert "4.25" in run(f"load-quakes {options}")
    assert "published" in run(
        "publish-quakes --warehouse ~/warehouse --start 2026-03-20 --end 2026-03-21"
    )
    arrived("quake_feed")
    run("stream-quakes --arrivals ~/arrivals --location ~/live")
    assert (tmp_path / "live" / "daily").is_dir()


def test_shop_and_search_commands(spark, run, tmp_path):
    cart = {"session_id": "S", "expires_at": "2026-01-01 00:00:00"}
    make_inbox_df(spark, ("carts", cart)).write.json(str(tmp_path / "first"))
    make_inbox_df(
        spark, ("products", make_product("LAMP", "Lamp", in_stock=1))
    ).write.json(str(tmp_path / "second"))
    make_updates_df(spark, ("products", "LAMP", {"add_tag": "folding"})).write.parquet(
        str(tmp_path / "updates")
    )
    assert "loaded" in run("reload-shop --inbox ~/first --shop ~/shop")
    run("insert-documents --inbox ~/second --shop ~/shop")
    run(
        "update-shop --updates ~/updates --batch monday --shop ~/shop --reports ~/reports"
    )
    assert run("expire-carts --shop ~/shop") == "1\n"
    rerun_options = (
        "--inbox ~/second --updates ~/updates --batch tuesday --clock 2026-05-01"
    )
    assert "duplicate_count" in run(
        f"run-shop {rerun_options} --shop ~/shop --reports ~/reports"
    )
    run("export-table --table ~/shop/products --output ~/plain")
    assert [
        row.tags for row in spark.read.parquet(str(tmp_path / "plain")).collect()
    ] == [["folding"]]
    assert str(tmp_path / "shop" / "products" / "v2-") in run(
        "list-unused --table ~/shop/products"
    )
    run("index-products --shop ~/shop --index ~/terms --stemmed")
    assert "LAMP" in run(
        "search-products --shop ~/shop --index ~/terms --stemmed --phrase folds"
    )


@pytest.mark.parametrize(
    ("name", "table"), [("carts", "shop_updates"), ("orders", "shop_inbox")]
)
def test_shop_streams_add_rows_to_exported_collections(
    spark, run, tmp_path, arrived, name, table
):
    arrived(table)
    run(
        f"stream-{name} --arrivals ~/arrivals --shop ~/shop --export {get_data_dir('sf0.001')}"
    )
    (collection,) = [
        collection for collection in COLLECTIONS if collection.name == name
    ]
    exported_df = load_table(spark, get_data_dir("sf0.001"), collection.table)
    assert (
        Shop(spark, str(tmp_path / "shop")).read(collection).count()
        > exported_df.count()
    )


def test_weather_commands(spark, run, tmp_path, arrived):
    messages_df = spark.read.parquet(str(arrived("weather_messages")))
    run(
        "convert-weather --source ~/arrivals --sink ~/out/ok --rejects ~/out/bad --consumer one --progress ~/progress"
    )
    run(
        "follow-weather --source ~/arrivals --sink ~/out/new --consumer two --progress ~/progress"
    )
    run("summarise-weather --source ~/arrivals --location ~/weather")
    assert (
        spark.read.parquet(str(tmp_path / "out"), recursiveFileLookup=True).count()
        == messages_df.count()
    )
    assert (tmp_path / "weather" / "hourly").is_dir()


def test_patient_command(spark, run, tmp_path, arrived):
    patients_df = spark.read.parquet(str(arrived("patients")))
    run("study-patients --register ~/arrivals --year 2030 --output ~/study")
    assert len(list((tmp_path / "study").iterdir())) == 9
    assert (
        spark.read.parquet(str(tmp_path / "study" / "snapshot")).dtypes[:-2]
        == patients_df.dtypes
    )


def test_classifier_commands(run, arrived):
    arrived("model_samples")
    model_path = run(
        "train-classifier --samples ~/arrivals --location ~/runs --experiment first --elastic-net"
    ).strip()
    batch_output = run(
        f"score-samples --model {model_path} --samples ~/arrivals --output ~/scores"
    )
    assert "probability" in batch_output
    assert (
        run(
            f"stream-scores --model {model_path} --arrivals ~/arrivals --location ~/live"
        )
        == batch_output
    )
