"""Tests for each dataset's parsing rules and reject reasons. All file contents are synthetic."""

import json
import os

from countyworks.ingest import datasets
from countyworks.ingest.file_loads import append_each_version
from countyworks.plans import loads
from countyworks.sources.landing import read_landing_folder
from countyworks.streaming.service import stream_county_case_files
from tests.support.compare import records, tuples
from tests.support.plain_files import RACE_FIELDS
from tests.support.tables import at
from tests.support.workbooks import workbook

CASE_HEADER = "a,b,c,d,e,f,g,h,i,j\n"
MEASURES_XML = (
    '<row r="3"><c r="A3"><v>1000</v></c></row>'
    '<row r="4"><c r="A4" t="s"><v>0</v></c><c r="C4" t="s"><v>1</v></c><c r="DE4"><v>25</v></c><c><v>5E1</v></c></row>'
    '<row r="5"><c r="A5" t="inlineStr"><is><t></t></is></c></row>'
    '<row r="9"><c r="A9"><v>1003</v></c><c r="DG9" t="inlineStr"><is><t> 2,000:1</t></is></c></row>'
    '<row><c r="Z10"><v>1</v></c></row>'
)
SHARED_STRINGS_XML = "<si><t>01001</t></si><si><r><t>Ash </t></r><r><t>&amp; Elm</t></r><rPh><t>hint</t></rPh></si>"
RANKINGS_WORKBOOK = workbook(
    {"Introduction": "", "Ranked Measure Data": MEASURES_XML}, SHARED_STRINGS_XML
)


def outcomes(spark, dataset, *contents):
    """Parse each file and return its rows as tuples, or its reject reason."""
    files = list(
        enumerate(
            content.encode() if isinstance(content, str) else content
            for content in contents
        )
    )
    parsed = records(
        dataset.parse(
            spark.createDataFrame(files, "file_id int, content binary")
        ).orderBy("file_id")
    )
    return [
        file["reject_reason"]
        or [tuple(row[name] for name in dataset.columns) for row in file["rows"]]
        for file in parsed
    ]


def land_file(folder, bucket, name, content, minutes):
    path = folder / bucket / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (at(minutes).timestamp(),) * 2)


def test_state_names_parsing(spark):
    cases = {
        '[["state","NAME"],["01"," Pe\\u00f1a "],["01",null]]': [
            ("01", " Peña "),
            ("01", None),
        ],
        '[["NAME","state"]]': [],
        '[["name","state"]]': "missing columns: NAME",
        '[["NAME","state","extra"]]': "unexpected columns: extra",
        '[["NAME","state"],["Alpha",1]]': "not a JSON array of arrays of text",
        '[["NAME","state"],["Alpha"]]': "a record has more or fewer fields than the header",
        '[["NAME","NAME"]]': "the header has a null or repeated name",
        b'[["NAME","state"],["\xf1","01"]]': "not UTF-8 text",
    }
    assert outcomes(spark, datasets.STATE_NAMES, *cases) == list(cases.values())


def test_population_counts_are_strictly_validated(spark):
    def build_json(*last_counts):
        counts = ["1"] * (9 - len(last_counts)) + list(last_counts)
        return json.dumps([[*RACE_FIELDS, "state", "county"], [*counts, "01", None]])

    max_bigint = 2**63 - 1
    reject_reason = "a count is missing, or pop_other is too large"
    cases = {
        build_json("-5"): [(*[1] * 8, -5, -2, "01", None)],
        build_json(str(max_bigint), "1", "-2"): [
            (*[1] * 6, max_bigint, 1, -2, max_bigint, "01", None)
        ],
        build_json(str(max_bigint)): reject_reason,
        build_json(None, "1", "1", "1", "1"): reject_reason,
        build_json(
            "1.5"
        ): "values that are not bigint in: pop_other__two_or_more_races_nonhis",
    }
    assert outcomes(spark, datasets.POPULATION_BY_RACE, *cases) == list(cases.values())


def test_neighbor_lists_preserve_file_order(spark):
    cases = {
        'x,fipsneighbor,fipscounty\n"a, b",03,01\n,,07\n,03,03\n,01,01\n,01,\n,03,01\n': [
            ("01", ["03", "01", "03"]),
            ("03", ["03"]),
            ("07", []),
        ],
        "fipscounty,fipsneighbor": [],
        "fipscounty,fipsneighbor,fipscounty": "repeated columns: fipscounty",
        'fipscounty,fipsneighbor\n"01,03': "a quoted field is not closed at its end",
        "\n": "there is no header",
    }
    assert outcomes(spark, datasets.COUNTY_ADJACENCY, *cases) == list(cases.values())


def test_death_headers_are_normalized(spark):
    cases = {
        "\ufeffFIPS Code,COVID-19 Deaths,Footnote\r\n01001,NA,N/A\r\n": [
            (1001, *[None] * 10)
        ],
        "FIPS Code,fips-code": "repeated columns: fips_code",
        "Data as of\n2020-02-30": "values that are not date in: data_as_of",
    }
    assert outcomes(spark, datasets.COVID_DEATHS, *cases) == list(cases.values())


def test_county_case_columns_are_mapped_by_position(spark):
    row = (at().date(), ' Ash "A"', None, 1001, -3, *[None] * 5)
    cases = {
        CASE_HEADER + '2020-10-05," Ash ""A""",,01001,-3,,,,,': [row],
        CASE_HEADER + ",,,,NA,,,,,": "values that are not bigint in: cases",
        "a,b": "2 columns instead of 10",
    }
    assert outcomes(spark, datasets.COUNTY_CASES, *cases) == list(cases.values())


def test_large_files_and_fields_are_fully_validated(spark):
    note = 'a ""long"",\r\nnote ' * 50_000
    body = (
        CASE_HEADER
        + f',"{note}",,,,,,,,\n'
        + "2020-10-05,Ash,Alpha,1001,1,,,,,\n" * 50_000
    )
    rows, quote_error, type_error = outcomes(
        spark, datasets.COUNTY_CASES, body, body + ',"', body + ",,,x,,,,,,"
    )
    assert len(rows) == 50_001 and rows[0][1] == note.replace('""', '"')
    assert (quote_error, type_error) == (
        "a quoted field is not closed at its end",
        "values that are not bigint in: fips",
    )


def test_workbook_parsing(spark):
    non_numeric_xml = (
        '<row r="4"><c r="DE4" t="inlineStr"><is><t>withheld</t></is></c></row>'
    )
    cases = {
        RANKINGS_WORKBOOK: [
            ("01001", None, "Ash & Elm", 25.0, 50.0, None),
            ("1003", None, None, None, None, " 2,000:1"),
            (None,) * 6,
        ],
        workbook(
            {"Ranked Measure Data": non_numeric_xml}
        ): "values that are not double in: num_primary_care_physicians",
        workbook(
            {"Other": MEASURES_XML}
        ): "unreadable workbook: there is no sheet 'Ranked Measure Data'",
        RANKINGS_WORKBOOK[:100]: "unreadable workbook: File is not a zip file",
    }
    assert outcomes(spark, datasets.PRIMARY_CARE_ACCESS, *cases) == list(cases.values())


def test_load_from_landing_folder(spark, warehouse, tmp_path):
    folder = tmp_path / "landing"
    location = f"landing:{folder}"
    assert loads.load_state_names(spark, location, warehouse).count() == 0
    land_file(
        folder, "north", "state_names.json", '[["NAME","state"],["Alpha","01"]]', 0
    )
    land_file(folder, "south", "state_names.json", "", 0)
    land_file(folder, "south", "primary-care-New Alpha.xlsx", RANKINGS_WORKBOOK, 0)
    for _ in range(2):
        assert loads.load_state_names(spark, location, warehouse).count() == 1
    land_file(
        folder, "north", "state_names.json", '[["NAME","state"],["Alpha","01"]]', 5
    )

    loaded_df = loads.load_state_names(spark, location, warehouse).drop("file_id")
    assert tuples(loaded_df) == [("01", "Alpha", at(0)), ("01", "Alpha", at(5))]
    rejected_df = warehouse.read(datasets.STATE_NAMES.file_log).filter(
        "reject_reason IS NOT NULL"
    )
    assert tuples(rejected_df, "bucket_name") == [("south",)]
    assert loads.load_primary_care_access(spark, location).count() == 3


def test_landing_folder_stream_detects_overwritten_files(spark, warehouse, tmp_path):
    def run_stream():
        return tuples(
            stream_county_case_files(spark, f"landing:{tmp_path}/in", warehouse),
            "accepted",
            "total_cases",
        )

    land_file(
        tmp_path / "in", "north", "county_cases.csv", CASE_HEADER + ",,,,3,,,,,", 0
    )
    assert run_stream() == run_stream() == [(True, 3)]
    land_file(
        tmp_path / "in", "north", "county_cases.csv", CASE_HEADER + ",,,,5,,,,,", 360
    )
    land_file(tmp_path / "in", "south", "county_cases.csv", "", 360)
    assert run_stream() == [(False, 0), (True, 3), (True, 5)]


def test_loaded_file_is_not_reread(spark, warehouse, tmp_path):
    for bucket in ("north", "south"):
        land_file(
            tmp_path / "in",
            bucket,
            "state_names.json",
            '[["NAME","state"],["Alpha","01"]]',
            0,
        )
        files_df = read_landing_folder(spark, f"{tmp_path}/in")
        if bucket == "south":
            (tmp_path / "in/north").rename(tmp_path / "in/elsewhere")
        append_each_version(warehouse, datasets.STATE_NAMES, files_df)
    assert tuples(warehouse.read(datasets.STATE_NAMES.table), "bucket_name") == [
        ("north",),
        ("south",),
    ]


def test_invalid_income_file_blocks_bucket_until_replaced(spark, warehouse, tmp_path):
    def run_load():
        income_df = loads.load_household_income(
            spark, f"landing:{tmp_path}/in", warehouse
        )
        return tuples(income_df, "state", "year", "ingestion_time")

    land_file(
        tmp_path / "in",
        "north",
        "SAIPE_1989.json",
        '[["state","STATE","YEAR"],["echo","01","1989"]]',
        0,
    )
    land_file(tmp_path / "in", "north", "SAIPE_1993.json", '[["YEAR"],["n/a"]]', 1)
    assert run_load() == []
    assert tuples(
        warehouse.read(datasets.HOUSEHOLD_INCOME.file_log), "file_name", "reject_reason"
    ) == [
        ("SAIPE_1989.json", "in one load with the rejected file SAIPE_1993.json"),
        ("SAIPE_1993.json", "values that are not bigint in: year"),
    ]
    land_file(tmp_path / "in", "north", "SAIPE_1993.json", '[["YEAR"],["1993"]]', 2)
    assert run_load() == run_load() == [(None, 1993, at(2)), ("01", 1989, at(2))]


def test_header_only_file_clears_bucket_rows_and_invalid_file_preserves_them(
    spark, warehouse, tmp_path
):
    def run_load():
        return tuples(
            loads.replace_care_facilities(spark, f"landing:{tmp_path}/in", warehouse),
            "bucket_name",
            "id",
        )

    header = ",".join(datasets.CARE_FACILITIES.columns) + "\n"
    for bucket in ("east", "north", "south"):
        land_file(
            tmp_path / "in",
            bucket,
            loads.FACILITY_FILE_NAME,
            header + "1" + "," * 12,
            0,
        )
    assert run_load() == [("east", 1), ("north", 1), ("south", 1)]
    land_file(tmp_path / "in", "north", loads.FACILITY_FILE_NAME, header, 1)
    land_file(tmp_path / "in", "south", loads.FACILITY_FILE_NAME, "<html>", 1)
    assert run_load() == [("east", 1), ("south", 1)]
