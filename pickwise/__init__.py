"""pickwise: preference-aware fantasy-basketball ranking on Spark.

Landed provider feeds become a player-season store; players are scored with
a fixed linear formula; each user's taste is learned from pairwise choices
and draft order; statistical rank and model-driven expected wins are blended
into personal leaderboards. Every job is a DataFrame plan over whole tables,
grouped by season and user, so one run serves every league and user.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions of this package run inside Python workers (pandas UDFs); shipping
# them by value means workers need no copy of the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
