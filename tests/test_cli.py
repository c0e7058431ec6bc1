"""The command-line entry point, run as a separate process."""

import json
import os
import subprocess
import sys
from pathlib import Path

REPO = str(Path(__file__).resolve().parents[1])

# Made-up people export for the run.
CSV = 'name,age,birthday,gender\nAda,41,09-03-1984,f\nOmar,n/a,09-03-1984,m\nKofi,41,09-03-1984, \n'
SPEC = ('[{"existing_col_name":"name","new_col_name":"first_name"},'
        '{"existing_col_name":"age","new_col_name":"years","new_data_type":"integer"}]')


def run(*args):
    env = {**os.environ, "PYTHONPATH": REPO,
           "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    return subprocess.run([sys.executable, "-m", "conform", *args], env=env, capture_output=True, text=True,
                          timeout=600)


def test_cli_writes_report_and_refuses_bad_spec(scratch):
    csv_path, spec_path, bad_path = f"{scratch}/p.csv", f"{scratch}/s.json", f"{scratch}/bad.json"
    Path(csv_path).write_text(CSV, encoding="utf-8")
    Path(spec_path).write_text(SPEC, encoding="utf-8")
    Path(bad_path).write_text('[{"existing_col_name":"surname"}]', encoding="utf-8")
    done = run(csv_path, spec_path, f"{scratch}/out")
    assert done.returncode == 0, done.stderr[-2000:]
    text = "".join(p.read_text(encoding="utf-8") for p in Path(f"{scratch}/out").glob("part-*"))
    assert json.loads(text) == [
        {"Column": "first_name", "Unique_values": 2, "Values": [{"Ada": 1}, {"Omar": 1}]},
        {"Column": "years", "Unique_values": 1, "Values": [{"41": 1}]},
    ]
    refused = run(csv_path, bad_path, f"{scratch}/never")
    assert refused.returncode == 2 and "surname" in refused.stderr
    assert not Path(f"{scratch}/never").exists()


def test_many_files_get_the_reports_of_single_runs_in_as_few_jobs_as_one(spark, scratch):
    """Made-up files: equal and shuffled headers, no kept rows, a clashing header and a bad spec."""
    from conform.plans.pipeline import run_pipeline, run_pipelines

    ages = '[{"existing_col_name": "age", "new_col_name": "years", "new_data_type": "integer"}]'
    texts = {"1": ("name,age\nAda,36\nBob, \nEve,x\n", ages), "2": ('age,name,\n36,"A,\nda",1\n36,Bob\n', ages),
             "3": ("name,age\n ,1\n", ages), "4": ("age,Age\n1,2\n", ages), "5": ("name,age\nAda,36\n", "[")}
    texts |= {str(i): texts["1"] for i in range(6, 12)}
    for base, names in (("one", ["1"]), ("many", list(texts))):
        for name in names:
            for kind, text in zip(("csv", "spec"), texts[name]):
                folder = Path(f"{scratch}/{base}/{kind}/key={name}")
                folder.mkdir(parents=True)
                (folder / "part-0").write_text(text)
    jobs = {}
    for base in ("one", "many"):
        spark.sparkContext.setJobGroup(f"{scratch}/{base}", base)
        reports = run_pipelines(spark, f"{scratch}/{base}/csv", f"{scratch}/{base}/spec", f"{scratch}/{base}/out", "key")
        jobs[base] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{scratch}/{base}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    got = {r.file_name: tuple(r)[1:] for r in reports.collect()}
    assert set(got) == set(texts) - {"4", "5"}
    for name in ("1", "2", "3"):
        single = run_pipeline(spark, f"{scratch}/many/csv/key={name}", texts[name][1], f"{scratch}/single/{name}")
        assert [got[name]] == [tuple(r) for r in single.collect()]
        written = [json.loads(spark.read.text(p, wholetext=True).first().value) for p in (f"{scratch}/single/{name}", f"{scratch}/many/out/report/key={name}")]
        assert written[0] == written[1]
    assert jobs["many"] <= jobs["one"] + 3
