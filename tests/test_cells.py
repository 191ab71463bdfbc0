"""Tests for cell and CSV line parsing against Python reference parsers. Malformed inputs are synthetic."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, struct, when

from ferrocast.functions.cells import first_number, parse_noisy_number, parse_number
from ferrocast.functions.csv_records import field_count, has_valid_quoting, split_record
from ferrocast.operators.cleaning import clean_grouped_numbers, clean_percentages
from tests.awkward import EDGE_CASE_CELLS


def evaluate(spark, function, texts):
    df = spark.createDataFrame(
        pa.table({"text": pa.array(texts, pa.string())})
    ).repartition(2)
    return dict(df.select("text", function(col("text"))).collect())


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def python_number(text):
    if text is None or not re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
    ):
        return None
    number = Decimal(text.strip())
    in_range = abs(number) < Decimal("999999999999.9999995")
    return number.quantize(Decimal("0.000001"), ROUND_HALF_UP) if in_range else None


def python_noisy_number(text):
    if text is None or (
        "-" in text and not re.fullmatch(r"-\d+\.?\d*", text, re.ASCII)
    ):
        return None
    return python_number(re.sub("[ ,$%]", "", text))


@pytest.mark.parametrize(
    ("function", "expected"),
    [(parse_number, python_number), (parse_noisy_number, python_noisy_number)],
)
@pytest.mark.parametrize("ansi", [True, False])
def test_number_parsing_matches_reference_for_all_short_strings(
    spark, configure, function, expected, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    texts = generate_all_strings("07.-+e ,\n", 5) + EDGE_CASE_CELLS
    assert evaluate(spark, function, texts) == {text: expected(text) for text in texts}


def test_extreme_numbers_do_not_raise_or_hang(spark):
    expected = {
        "1e2147483647": None,
        "1e99999999999": None,
        "1e-2147483647": 0,
        "0e2147483647": 0,
        "1e+0000002": 100,
        "999999999999.9999995": None,
        "1" * 50_000 + "x": None,
        "\x011": None,
    }
    assert evaluate(spark, parse_number, list(expected)) == expected


def test_extracts_first_number_from_industry_codes(spark):
    expected = {
        "NACE 24.1": Decimal("24.1"),
        "Rev. 2: 24.1": 2,
        "C07.": 7,
        "none": None,
        "9" * 13: None,
        None: None,
    }
    assert evaluate(spark, first_number, list(expected)) == expected


def test_strict_parsing_reports_invalid_cell_but_tolerates_nulls_and_rejected_hyphens(
    spark,
):
    percentages_df = spark.sql("VALUES ('78%'), ('0.5'), ('-80%'), (NULL) AS t(cell)")
    fractions = [
        row.cell
        for row in clean_percentages(
            percentages_df, ["cell"], reject_hyphen=True
        ).collect()
    ]
    assert fractions == [Decimal("0.78"), Decimal("0.5"), None, None]
    with pytest.raises(PySparkException, match="Unreadable number in slope: tbc"):
        clean_grouped_numbers(
            spark.sql("VALUES ('1,000'), ('tbc') AS t(slope)"), ["slope"]
        ).collect()


def parse_csv_reference(line):
    """Split a line into fields strictly following RFC 4180, or return None if it is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == '"':
            if state == "bare":
                return None
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "quoted":
            fields[-1] += character
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "bare"
    return None if state == "quoted" else [field or None for field in fields]


def test_csv_parsing_follows_strict_quoting_rules(spark):
    rng = random.Random(0)
    lines = generate_all_strings('a," ', 7) + [
        "".join(rng.choices('ab,,""\\#\t\r é', k=9)) for _ in range(20_000)
    ]
    lines += ['"' + 'x"",' * 30_000 + '",end', "a," * 30_000]
    field_names = ["first", "second", "third"]

    def parse_line(line):
        return when(
            has_valid_quoting(line),
            struct(field_count(line), split_record(line, field_names)),
        )

    def build_expected(fields):
        return fields and (len(fields), tuple([*fields, None, None][:3]))

    actual = evaluate(spark, parse_line, lines)
    assert [
        line[:20]
        for line in lines
        if actual[line] != build_expected(parse_csv_reference(line))
    ] == []
