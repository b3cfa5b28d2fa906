from ledgerlens.session import spread


def test_few_partitions_are_spread_over_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    assert spread(few).rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread(few).collect()) == list(range(100))
    many = spark.range(100).repartition(cores + 1)
    assert spread(many) is many
