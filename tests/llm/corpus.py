"""Helpers for building small test corpora. All languages, words and insults are synthetic."""

import io
import random
import re
from contextlib import redirect_stdout

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": "thr esk orn ald ing sk vin the ed".split(),
    "south": "ci ón la ro ña que do mi ra".split(),
    "east": "ши ко ва ня про ст ль жи ом".split(),
    "west": "eau oi é ment que ai lle ç ou".split(),
    "isle": "ka lu mo pi wa ho nu le'a ki".split(),
    "hill": "sch ung keit ß ei pf ach ü tz".split(),
}
INSULTS = ["grubnik", "zorbag", "fuzzwit", "blargh", "dweebix"]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def insert_insults(rng: random.Random, text: str) -> str:
    words = text.split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(len(words) + 1), insult)
    return " ".join(words)


def table(spark, rows, schema: str):
    """Create a DataFrame from tuples, using Arrow so that no Python worker is needed to read it."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(df, *names: str):
    """Add string columns whose names collide with an operator's intermediate and output columns."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in ("row", "a.b", *names))
    )


def count_text_shuffles(df) -> int:
    """Count the exchanges in the physical plan that shuffle whole rows or their text."""
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("formatted")
    return len(
        re.findall(r"\) Exchange\nInput .*\b(?:row|text)#", explain_output.getvalue())
    )
