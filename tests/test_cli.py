"""The command line runs the jobs end to end over a data root."""

import shutil
from pathlib import Path

from tarmac.__main__ import main


def test_jobs_from_the_command_line(spark, sf001, workdir):
    raw = Path(workdir) / "raw" / "flight_records"
    raw.mkdir(parents=True)
    shutil.copy(Path(sf001) / "flight_records.parquet", raw / "part-0.parquet")
    reports = main(["reports", "--root", workdir])
    assert reports["clean_rows"] <= reports["raw_rows"]
    months = main(["monthly", "--root", workdir])["months"]
    assert sum(m["total_flights"] for m in months) <= reports["clean_rows"]
    model = main(["model", "--root", workdir, "--split", "keyed", "--exact-candidates"])
    assert model["evaluation"]["tp"] + model["evaluation"]["fp"] + model["evaluation"]["fn"] + model["evaluation"]["tn"] == model["evaluation"]["total"]
    top = main(["publish", "--root", workdir])["top_airlines"]
    assert 0 < len(top) <= 10


def test_lake_load_and_stream_jobs(spark, sf001, workdir, capsys):
    main(["lake", "--root", workdir, "--raw", f"{sf001}/flight_records.parquet"])
    arrivals = f"{workdir}/landing"
    spark.read.parquet(f"{sf001}/flight_arrivals.parquet").write.parquet(arrivals)
    assert main(["load", "--root", workdir, "--arrivals", arrivals])["new_flights"] > 0
    assert main(["load", "--root", workdir, "--arrivals", arrivals])["new_flights"] == 0
    for job, more in (("stream-distinct", []), ("stream-scores", ["--model", f"{workdir}/curated/delay_model"])):
        main([job, "--landing", arrivals, "--output", f"{workdir}/{job}", "--checkpoint", f"{workdir}/{job}-progress", *more])
        assert spark.read.parquet(f"{workdir}/{job}").count() > 0
