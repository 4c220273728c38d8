"""Writers, GeoJSON reading and the command line, on made-up rows and the
sample tables, each writing into a fresh temporary folder."""

import os

import pytest

from staylens.plans import cli
from staylens.sources import (
    read_neighbourhood_features,
    write_delimited,
    write_pairs_text,
)
from staylens.sources.sinks import pairs_lines


def test_pairs_lines_and_refusal_to_overwrite(spark, tmp_path):
    df = spark.createDataFrame([("West", ["Cable TV", "TV"]), (None, ["Wifi"]), ("East", [])],
                               "neighbourhood string, amenities array<string>")
    lines = sorted(r.value for r in pairs_lines(df, "neighbourhood", "amenities").collect())
    assert lines == ["(East,)", "(West,Cable TV,TV)", "(null,Wifi)"]
    out = str(tmp_path / "pairs")
    write_pairs_text(df, out, "neighbourhood", "amenities")
    with pytest.raises(Exception):
        write_pairs_text(df, out, "neighbourhood", "amenities")


def test_single_file_csv_replaces_output(spark, tmp_path):
    out = str(tmp_path / "csv")
    df = spark.createDataFrame([("a,b", 1), ('q"x', 2)], "s string, n int")
    write_delimited(df, out, single_file=True)
    write_delimited(df, out, single_file=True)
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(parts) == 1
    text = open(os.path.join(out, parts[0])).read()
    assert text.splitlines()[0] == "s,n" and '"a,b"' in text and '"q""x"' in text


def test_geojson_feature_collection(spark, tmp_path):
    path = tmp_path / "n.geojson"
    # Made-up feature collection: a MultiPolygon, then a Polygon with no group.
    path.write_text('{"type": "FeatureCollection", "features": [\n'
                    ' {"type": "Feature", "properties": {"neighbourhood": "West", '
                    '"neighbourhood_group": "Alder"}, "geometry": {"type": "MultiPolygon", '
                    '"coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]]]}},\n'
                    ' {"type": "Feature", "properties": {"neighbourhood": "O\'Hara"}, '
                    '"geometry": {"type": "Polygon", "coordinates": [[[2, 2], [3, 2], [3, 3], [2, 2]]]}}'
                    "]}")
    rows = read_neighbourhood_features(spark, str(path)).orderBy("feature_idx").collect()
    assert [(r.feature_idx, r.neighbourhood, r.neighbourhood_group) for r in rows] == [
        (0, "West", "Alder"), (1, "O'Hara", None)]
    assert '"Polygon"' in rows[1].geometry


def test_cli_writes_tsv_with_job_arguments(spark, sf_dir, tmp_path):
    out = str(tmp_path / "alt")
    cli.run(["alternative_listings", "--data", sf_dir, "--out", out, "--listing-id", "1000000007",
             "--date", "2024-01-15", "--pct-higher", "20", "--km", "3", "--k", "10"])
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    header = open(os.path.join(out, parts[0])).readline().rstrip("\n")
    assert header.split("\t") == ["id", "name", "common_amenities", "distance_km", "price"]


def test_cli_writes_clean_and_quarantine(spark, odd_dir, tmp_path):
    cli.run(["invalid_listings", "--data", odd_dir, "--out", str(tmp_path / "q")])
    clean = spark.read.parquet(str(tmp_path / "q" / "clean")).count()
    bad = spark.read.parquet(str(tmp_path / "q" / "quarantine")).count()
    assert clean + bad == spark.read.parquet(f"{odd_dir}/listings.parquet").count() and bad > 0


def test_named_readers_and_writers(spark, sf_dir, tmp_path):
    from staylens.sources import read_membership, read_neighbourhoods, write_csv, write_tsv
    polygons = read_neighbourhoods(spark, f"{sf_dir}/neighbourhoods.parquet")
    assert polygons.columns == ["feature_idx", "neighbourhood", "neighbourhood_group",
                                "geometry_type", "polygons"]
    assert polygons.where("polygons IS NULL").count() == 0
    membership = read_membership(spark, f"{sf_dir}/listing_neighbourhoods.parquet")
    assert membership.columns == ["id", "neighbourhood"]
    df = spark.createDataFrame([(1, "a b")], "n int, s string")
    write_csv(df, str(tmp_path / "c"), single_file=True)
    write_tsv(df, str(tmp_path / "t"), single_file=True)
    csv = [f for f in os.listdir(tmp_path / "c") if f.endswith(".csv")][0]
    tsv = [f for f in os.listdir(tmp_path / "t") if f.endswith(".csv")][0]
    assert open(tmp_path / "c" / csv).read() == "n,s\n1,a b\n"
    assert open(tmp_path / "t" / tsv).read() == "n\ts\n1\ta b\n"


def test_show_rows_prints_every_row(spark, capsys):
    cli.show_rows(spark.range(2500))
    assert capsys.readouterr().out.split() == ["id", *map(str, range(2500))]


def test_cli_accepts_fractional_percentages():
    args = cli._parser(cli.jobs()).parse_args(["comparable_listings", "--data", "x", "--pct-higher", "12.5"])
    assert args.pct_higher == 12.5
