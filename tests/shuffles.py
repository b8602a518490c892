"""Helper for measuring the shuffle write size of a Spark action."""


def measure_shuffle_bytes(spark, action):
    """Run `action` and return the number of shuffle bytes written by Spark tasks while it ran."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    action()
    return get_total_shuffle_write() - bytes_before
