import glob

import numpy as np

from tripfit.operators.descent import GradientSums, _n_sums, fit_configs
from tripfit.operators.grids import Config
from tripfit.plans.csv_jobs import write_numbered
from tripfit.sources import csv_lines as C
from tripfit.sources import tables


def test_numbered_csv_holds_the_header_and_the_lines_as_they_are(spark, scratch):
    rows = [(2, "f", 3, 'b,"x, y"\\'), (1, "f", 2, "a,é"), (3, "g", 2, "c")]
    numbered = spark.createDataFrame(rows, "row_id long, file_name string, line_no long, line string")
    for _ in range(2):
        write_numbered(numbered, scratch)
        data = b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{scratch}/csv/part-*")))
        assert data.decode() == f'row_id,{C.HEADER}\n1,a,é\n2,b,"x, y"\\\n3,c\n'


def test_a_duration_with_a_carriage_return_is_rejected(spark):
    fields = "id1,1,2016-01-01 00:00:00,2016-01-01 00:05:00,1,-73.9,40.7,-73.8,40.8,N,300"
    lines = spark.createDataFrame([("f", 1, fields + "\r"), ("f", 2, fields + "\r\r")], tables.TRIP_LINE_SCHEMA)
    checked = C.with_validation(C.with_fields(C.classify(lines), text="text"))
    assert [r.reason for r in checked.orderBy("line_no").collect()] == [None, "label"]


def test_an_extreme_group_leaves_no_trace_in_the_others(spark):
    values = np.random.default_rng(1).uniform(1, 2, (1, 4, 3, 8))
    extreme = values.copy()
    extreme[0, :, 2] = 1e200
    sums = [GradientSums(("a",), (1.0,), (0, 1, 2), 3, v) for v in (values, extreme)]
    assert np.array_equal(sums[0].train_sums(1.0, 2), sums[1].train_sums(1.0, 2))


def test_slices_of_any_width_give_the_same_fits():
    values = np.random.default_rng(2).uniform(1, 2, (1, 4, 3, _n_sums(1)))
    sums = GradientSums(("a",), (1.0,), (0, 1, 2), 3, values)
    configs = [Config(i, 0.01 * (i + 1), 1.0, None, 0.0) for i in range(5)]
    assert fit_configs(sums, configs, [0, 1, None], slice_width=4) == fit_configs(sums, configs, [0, 1, None])
