"""An n-gram language model with Katz backoff (Katz, 1987), with fully distributed training and scoring.

``corpus`` encodes texts as word ids, ``estimates`` contains the estimation formulas, ``chunks`` shuffles n-grams
between tasks, and ``model`` defines the Spark jobs.
"""

from tarnhouse.llm.katz.model import KatzModel, train_and_score

__all__ = ["KatzModel", "train_and_score"]
