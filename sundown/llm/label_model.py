"""A generative model of how voters fire, given a true class that is known for few documents or none.

Given the class, each voter may also depend on one other voter. These dependencies form the tree with the most mutual
information (Chow and Liu, 1968), so voters that echo each other aren't counted twice. Expectation maximisation fits the
tree and the rates to the counts of the distinct ballots, which is all that it needs of a corpus.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from sundown.llm.fitting import sigmoid

TRAINING_STEPS = 40
PRIOR_PSEUDOCOUNT = 1.0


@dataclass(frozen=True)
class LabelModel:
    """``rates[class, voter, parent fired]`` is the chance that a voter fires. A root is its own parent, and ignores it.

    ``precisions`` is each voter's share of positive documents among those it fires on, and ``correlations`` has
    the correlation of every two voters within a class.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    precisions: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        ballots: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        leanings: np.ndarray,
    ) -> Self:
        """``ballots`` are bit masks with their ``counts`` and ``labels`` (NaN if unknown); ``leanings`` are 1 or -1.

        Documents with a label weigh at least as much as all the others together. Else a large corpus could make the
        classes stand for whatever else divides it most.
        """
        votes = _unpack_votes(ballots, len(leanings))
        known = ~np.isnan(labels)
        weights = counts * np.where(
            known, max(1, counts[~known].sum() / max(counts[known].sum(), 1)), 1
        )
        beliefs = np.where(known, labels, sigmoid(3.0 * (votes @ leanings) - 4))
        for _ in range(TRAINING_STEPS):
            model = cls._most_likely(votes, weights * np.stack([1 - beliefs, beliefs]))
            beliefs = np.where(known, labels, model.posteriors(ballots))
        return model

    def posteriors(self, ballots: np.ndarray) -> np.ndarray:
        votes = _unpack_votes(ballots, len(self.parents))
        evidence = self._evidence()[
            np.arange(len(self.parents)), votes[:, self.parents], votes
        ]
        return sigmoid(self._prior_odds() + evidence.sum(axis=1))

    def posterior_column(self, ballot: Column) -> Column:
        """The same as ``posteriors``, for a column."""
        odds = F.lit(self._prior_odds())
        for voter, (parent, evidence) in enumerate(
            zip(self.parents.tolist(), self._evidence())
        ):
            case = 2 * F.bit_get(ballot, F.lit(parent)) + F.bit_get(
                ballot, F.lit(voter)
            )
            odds += F.lit(evidence.ravel().tolist())[case]
        return 1 / (1 + F.exp(-odds))

    def _prior_odds(self) -> float:
        return float(np.log(self.prior / (1 - self.prior)))

    def _evidence(self) -> np.ndarray:
        """The log-likelihood ratio by voter, its parent's vote and its own."""
        negative, positive = np.log(np.stack([1 - self.rates, self.rates], axis=-1))
        return positive - negative

    @classmethod
    def _most_likely(cls, votes: np.ndarray, weights: np.ndarray) -> Self:
        """``weights[class, ballot]`` is the number of documents that are believed to be of that class."""
        voters = np.arange(votes.shape[1])
        states = np.stack([1 - votes, votes], axis=-1).reshape(
            len(votes), 2 * len(voters)
        )
        # joint[class, voter, its vote, other voter, its vote], smoothed towards voters that know nothing.
        joint = np.stack([(states.T * own) @ states for own in weights])
        overall = (weights.sum(axis=0) @ states + 1) / (weights.sum() + 2)
        joint = (joint + PRIOR_PSEUDOCOUNT * np.outer(overall, overall)).reshape(
            2, len(voters), 2, len(voters), 2
        )
        sizes = weights.sum(axis=1) + PRIOR_PSEUDOCOUNT
        single = joint[:, :, :, 0].sum(axis=-1)
        independent = np.einsum("cia,cjb,c->ciajb", single, single, 1 / sizes)

        parents = _maximum_spanning_tree(
            (joint * np.log(joint / independent)).sum(axis=(0, 2, 4))
        )
        with_parent = joint.transpose(0, 1, 3, 4, 2)[:, voters, parents]
        with_parent[:, parents == voters] = single[:, parents == voters, None]
        rates = np.clip(
            with_parent[..., 1] / with_parent.sum(axis=-1), 1e-12, 1 - 1e-12
        )
        covariances = (joint - independent)[:, :, 1, :, 1].sum(axis=0)
        spreads = np.sqrt((single.prod(axis=-1) / sizes[:, None]).sum(axis=0))
        precisions = single[1, :, 1] / single[:, :, 1].sum(axis=0)
        return cls(
            sizes[1] / sizes.sum(),
            parents,
            rates,
            precisions,
            covariances / np.outer(spreads, spreads),
        )


def _unpack_votes(ballots: np.ndarray, voters: int) -> np.ndarray:
    return (ballots[:, None] >> np.arange(voters) & 1).astype(np.int8)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Each node's parent in the spanning tree of the largest weight, grown from node 0."""
    parents = np.zeros(len(weights), int)
    inside = np.arange(len(weights)) == 0
    while not inside.all():
        crossing = np.where(inside[:, None] & ~inside, weights, -np.inf)
        parent, child = np.unravel_index(crossing.argmax(), crossing.shape)
        parents[child], inside[child] = parent, True
    return parents
