"""Landing CSV restores any text exactly: property test over generated rows."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakemart.sources.landing import read_landing, write_landing
from lakemart.sources.workspace import new_run_dir

# Text drawn from characters that stress CSV: quotes, separators, line breaks,
# spaces and tabs, non-ASCII letters. The NUL character is the reader's NULL
# marker and is left out.
ALPHABET = st.sampled_from(list('ab ,"\r\n\t;Zü—Ø\'\\x0'))
TEXT = st.one_of(st.none(), st.text(ALPHABET, max_size=12))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=40))
def test_any_text_round_trips(spark, rows):
    data = [(i, a, b) for i, (a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, a string, b string")
    path = os.path.join(new_run_dir(spark, "csv-property"), "t")
    write_landing(df, path, records_per_file=7)
    back = sorted((int(r.id), r.a, r.b) for r in read_landing(spark, path).collect())
    assert back == sorted(data)
