"""petalrec: recommendation analytics for a cosmetics shop, built on Spark DataFrames.

Every operator takes DataFrames and returns DataFrames. The jobs in
``petalrec.plans`` chain them into the named batch and streaming jobs a data
team runs: review cleaning, scoring, temporal splits, model training, top-k
serving, search, evaluation, drift checks and service monitoring.
"""

from petalrec.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
