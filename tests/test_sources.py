"""Tests for file readers, column operators and downloads. All files and URLs are synthetic."""

import io
import urllib.error

import pytest
from pyspark.errors import PySparkException

from countyworks.operators import columns
from countyworks.operators.frames import union_by_name
from countyworks.sinks.landing import encode_path_segment
from countyworks.sources import files
from countyworks.sources.publishers import RecordedPublishers, WebPublishers
from tests.support.compare import tuples
from tests.support.plans import capture_physical_plans
from tests.support.tables import at
from tests.support.workbooks import workbook


def test_csv_types_are_inferred_unless_overridden(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'code,n.o,day,note\n01001,NA,2020-10-05,"say ""hi""\nthere"\n48001,1.5,,\n'
    )
    inferred_df = files.read_csv(spark, str(tmp_path), multi_line=True)
    assert inferred_df.dtypes == [
        ("code", "bigint"),
        ("n.o", "double"),
        ("day", "date"),
        ("note", "string"),
    ]
    assert tuples(
        files.read_csv(spark, str(tmp_path), {"code": "string"}, multi_line=True)
    ) == [
        ("01001", None, at().date(), 'say "hi"\nthere'),
        ("48001", 1.5, None, None),
    ]


def test_csv_handles_mixed_value_formats_and_case_sensitive_headers(spark, tmp_path):
    header = "STATE,state,seen,rate,count\n"
    (tmp_path / "a.csv").write_text(header + "01,x,2020-10-05 01:02:00,.5,+3\n")
    (tmp_path / "b.csv").write_text(header + "48,y,2020-10-05T01:03:00.0Z,n/a,null\n")
    inferred_df = files.read_csv(spark, str(tmp_path), {"STATE": "string"})
    assert inferred_df.columns == header.strip().split(",")
    assert [data_type for _, data_type in inferred_df.dtypes] == [
        "string",
        "string",
        "timestamp",
        "double",
        "bigint",
    ]
    assert sorted(tuples(inferred_df)) == [
        ("01", "x", at(62), 0.5, 3),
        ("48", "y", at(63), None, None),
    ]
    (tmp_path / "c.csv").write_text("state,STATE,seen,rate,count\n")
    with pytest.raises(ValueError, match="header"):
        files.read_csv(spark, str(tmp_path))


def test_large_csv_is_split_into_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 10_000})
    (tmp_path / "a.csv").write_text(
        "n\n" + "".join(f"{number}\n" for number in range(10_000))
    )
    df = files.read_csv(spark, str(tmp_path))
    assert df.rdd.getNumPartitions() > 3 and tuples(df) == [
        (number,) for number in range(10_000)
    ]


def test_csv_by_position_ignores_header_and_fails_on_invalid_values(spark, tmp_path):
    schema = {"fips": "bigint", "county": "string"}
    (tmp_path / "good.csv").write_text("x,y\n01001,Ash\n")
    assert tuples(files.read_csv_by_position(spark, str(tmp_path), schema)) == [
        (1001, "Ash")
    ]
    (tmp_path / "bad.csv").write_text("x,y\nmany,Elm\n")
    with pytest.raises(Exception, match="bad.csv"):
        files.read_csv_by_position(spark, str(tmp_path), schema).collect()


def test_json_files_matching_prefix_are_unioned_by_case_sensitive_name(spark, tmp_path):
    (tmp_path / "SAIPE_1989.json").write_text('[["STATE","state"],["01","echo"]]')
    (tmp_path / "SAIPE_2018.json").write_text(
        '[["state","STATE","YEAR"],["echo","48","2018"]]'
    )
    (tmp_path / "other.json").write_text("<html>")
    combined_df = files.read_values_json(spark, str(tmp_path), "SAIPE")
    assert tuples(columns.drop_exact(combined_df, ["state"])) == [
        ("01", None),
        ("48", "2018"),
    ]

    with pytest.raises(PySparkException, match="other.json"):
        files.read_values_json(spark, str(tmp_path))
    assert (
        files.read_values_json(spark, str(tmp_path), skip_malformed=True).count() == 2
    )
    with pytest.raises(FileNotFoundError):
        files.read_values_json(spark, str(tmp_path), "S*")


def test_files_are_listed_recursively_on_executors(spark, tmp_path):
    root = tmp_path / "some 100% folder"
    expected = ["S_top", "a/S_one", "a/b c/%41/S_deep", "_year=2018/S_keyed"]
    for name in [
        *expected,
        "a/other",
        "a/s_lower",
        ".hidden/S_no",
        "_temporary/S_no",
        "a/S_no._COPYING_",
        "S_dir/no",
    ]:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(f'[["name"],["{name}"]]')
    (root / "S_empty").touch()

    def read_names(path):
        return sorted(
            name for (name,) in files.read_values_json(spark, str(path), "S_").collect()
        )

    assert read_names(root) == sorted(expected)
    assert read_names(root / "S_top") == ["S_top"] and read_names(
        root / "[a]"
    ) == sorted(expected[1:3])
    assert not any(
        "Scan binaryFile" in plan
        for plan in capture_physical_plans(spark, lambda: read_names(root))
    )


def test_reads_sheet_from_every_workbook(spark, tmp_path):
    rows_xml = '<row r="1"><c r="A1"><v>0</v></c></row><row r="2"><c r="A2"><v>1</v></c><c r="AB2"><v>2</v></c></row>'
    for name in ("care-New Alpha.xlsx", "care-Beta.xlsx"):
        (tmp_path / name).write_bytes(workbook({"Notes": "", "Data": rows_xml}))
    sheet_df = files.read_workbook_sheet(
        spark, str(tmp_path), "Data", {"far": 27, "gap": 5, "near": 0}, skip_rows=1
    )
    assert tuples(sheet_df) == [("2", None, "1")] * 2
    with pytest.raises(PySparkException, match="there is no sheet"):
        files.read_workbook_sheet(spark, str(tmp_path), "Other", {"near": 0}).collect()


def test_column_name_matching_is_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["STATE", "state", "COVID-19 Deaths (all)"])
    assert tuples(columns.select_exact(df, ["state"])) == [(2,)]
    renamed_df = columns.rename_exact(df, {"state": "echo", "absent": "ignored"})
    assert columns.normalize_names(renamed_df).columns == [
        "state",
        "echo",
        "covid_19_deaths_(all)",
    ]
    with pytest.raises(ValueError, match="collide"):
        columns.normalize_names(df)
    with pytest.raises(KeyError):
        columns.drop_exact(df, ["State"])
    with pytest.raises(ValueError):
        union_by_name([])


@pytest.mark.parametrize("value", [" 1", "1.0", "", 1.5, float("nan")])
def test_strict_cast_rejects_non_integer_values(spark, value):
    with pytest.raises(PySparkException, match="not bigint"):
        columns.cast_strictly(
            spark.createDataFrame([(value,)], ["count"]), {"count": "bigint"}
        ).collect()


@pytest.mark.parametrize("kind", ["web", "recorded"])
def test_download_uses_first_successful_url(spark, kind):
    statuses = {
        "https://a/good one": 200,
        "https://a/also": 200,
        "https://a/gone": 404,
        "https://a/down": None,
    }

    def fake_urlopen(url, timeout):
        assert " " not in url and timeout
        if (status := statuses.get(url.replace("%20", " "))) is None:
            raise TimeoutError("timed out")
        if status >= 400:
            raise urllib.error.HTTPError(url, status, "refused", None, None)
        return io.BytesIO(url[-3:].encode())

    responses = [(url, status, url[-3:].encode()) for url, status in statuses.items()]
    publishers = {
        "web": WebPublishers(connections=2, retry_delays=(0,), opener=fake_urlopen),
        "recorded": RecordedPublishers(
            spark.createDataFrame(responses, ["address", "http_status", "content"])
        ),
    }[kind]
    ok, fallback, not_found, unreachable = statuses
    candidates = [
        [ok, fallback],
        [ok, fallback],
        [not_found, fallback],
        [unreachable, ok],
        [unreachable, not_found],
    ]
    assert tuples(
        publishers.download(
            spark.createDataFrame([(urls,) for urls in candidates], ["candidates"])
        )
    ) == [
        ([unreachable, not_found], None, None, "HTTP 404"),
        ([unreachable, ok], ok, b"one", None),
        ([not_found, fallback], fallback, b"lso", None),
        ([ok, fallback], ok, b"one", None),
    ]


def test_only_transient_failures_are_retried(spark):
    statuses = {
        "https://a/busy": [503, 429, 200],
        "https://a/gone": [404, 200],
        "https://a/down": [500, 502, 504, 200],
    }

    def fake_urlopen(url, timeout):
        if (status := statuses[url].pop(0)) >= 400:
            raise urllib.error.HTTPError(url, status, "refused", None, None)
        return io.BytesIO(b"rows")

    candidates_df = spark.createDataFrame(
        [([url],) for url in statuses], ["candidates"]
    )
    responses_df = WebPublishers(
        connections=1, retry_delays=(0, 0), opener=fake_urlopen
    ).download(candidates_df)
    assert tuples(responses_df, "content", "error") == [
        (None, "HTTP 404"),
        (None, "HTTP 504"),
        (b"rows", None),
    ]


def test_local_files_are_opened_only_if_allowed(spark, tmp_path):
    (tmp_path / "data.csv").write_text("a,b")
    candidates_df = spark.createDataFrame(
        [([(tmp_path / "data.csv").as_uri()],)], ["candidates"]
    )
    assert tuples(WebPublishers(connections=1).download(candidates_df), "content") == [
        (None,)
    ]
    assert tuples(
        WebPublishers(connections=1, schemes=("file",)).download(candidates_df),
        "content",
    ) == [(b"a,b",)]


def test_encoded_path_segments_are_unique_and_not_hidden():
    names = [
        "",
        "%",
        ".",
        "..",
        "../x",
        "_a",
        "a/b",
        "a%2Fb",
        "x" * 300,
        "x" * 301,
        "é" * 200,
    ]
    segments = [encode_path_segment(name) for name in names]
    assert len(set(segments)) == len(names)
    assert all(
        "/" not in segment and segment[0] not in "._" and len(segment) < 255
        for segment in segments
    )
    assert (
        encode_path_segment("primary-care-New Alpha.xlsx")
        == "primary-care-New Alpha.xlsx"
    )
