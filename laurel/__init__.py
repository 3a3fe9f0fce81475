"""laurel: Spark jobs for a graduate-profile site with a daily sealed-bid auction.

The package turns the site's tables (accounts, profiles, qualifications,
employment, events, auction cycles, bids, features, tokens and the web request
log) into analytics, auction settlement, access-log and token analytics,
validation and change-application jobs.  Every job is a DataFrame-to-DataFrame
function computed for all keys at once; the few sequential rules (the anchored
rate limiter, quota folds) run as partitioned pandas steps inside Spark tasks.

Layout:
    sources/    typed table loading, snapshot publishing, stream sources
    functions/  reusable column expressions (text, amounts, ids, time)
    operators/  the jobs themselves, one module per domain family
    plans/      ready-made jobs of (spark, data_dir) with the default settings
    streaming/  Structured Streaming versions of the continuous jobs
"""

from laurel.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value into Spark's Python tasks.

    Executors then need no copy of the package for the pandas steps.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
