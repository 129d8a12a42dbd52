from pyspark.sql import functions as F


def test_ids_stay_strings(spark, tmp_folder):
    path = f"{tmp_folder}/depths.csv"
    with open(path, "w") as fh:
        fh.write("id,z\n0012345678,5\n12345678e1,6\n")
    df = spark.read.csv(path, header=True, schema="id string, z int")
    assert sorted(r.id for r in df.collect()) == ["0012345678", "12345678e1"]
