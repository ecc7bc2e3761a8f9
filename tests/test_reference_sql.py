"""Every job with reference SQL returns what the SQL returns, on two input sets.

The sf0.01 tables exercise volume; the odd tables hold nulls, repeated rows and
repeated keys.
"""

import os

import pytest
from sqlcheck import duck, normalise

from salesmart import jobs
from salesmart.sql import names, reference_sql


@pytest.mark.parametrize("inputs", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, data_dir, name, inputs):
    folder = os.path.join(data_dir, inputs)
    if not os.path.exists(folder):
        pytest.skip(f"no {inputs} tables")
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    cols, want = duck(reference_sql(name), folder)
    assert df.columns == cols
    assert len(got) == len(want)
    assert normalise(got) == normalise(want)
