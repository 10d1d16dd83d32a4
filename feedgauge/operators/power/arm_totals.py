"""Sample arm-level sufficient statistics within a task, for one block of the rate pool.

A Welch test needs only an arm's count, sum and sum of squares of likes. These follow from the
histogram of likes per member, which is one multinomial draw over the exact distribution of likes.
An arm of a billion members therefore costs about as much as one of a thousand. Only the rare
members with very high view counts, who would inflate the PMF table, are sampled individually.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from feedgauge.operators.replicates import Arrays, Chunk, Sampler

SUMS = ("n", "sum", "squares")

_MAX_TABLE_LIKES = 8192
# Approximate cost of sampling one member individually, measured in multinomial categories.
_MEMBER_COST = 4
_MEMBER_BATCH_SIZE = 1_000_000


def compute_likes_distribution(
    views: np.ndarray,
    view_shares: np.ndarray,
    rates: np.ndarray,
    rate_shares: np.ndarray,
) -> np.ndarray:
    """Compute the PMF of likes as a binomial mixture over ``views`` and ``rates``.

    The mixture over rates is computed only for the maximum view count. The PMF for each smaller
    count is derived by removing one view at random, which avoids a views-by-rates matrix.
    """
    max_views = int(views.max(initial=0))
    likes = np.arange(max_views + 1)
    log_binom_coeffs = np.concatenate(
        [[0.0], np.cumsum(np.log((max_views - likes[:-1]) / likes[1:]))]
    )
    conditional_pmf = np.zeros(max_views + 1)
    conditional_pmf[0] += rate_shares[rates == 0].sum()
    conditional_pmf[max_views] += rate_shares[rates == 1].sum()
    interior_indices = np.flatnonzero((rates > 0) & (rates < 1))
    for batch in np.array_split(
        interior_indices, len(interior_indices) * max_views // _MEMBER_BATCH_SIZE + 1
    ):
        rate = rates[batch, None]
        binomial_pmfs = np.exp(
            log_binom_coeffs
            + likes * np.log(rate)
            + (max_views - likes) * np.log1p(-rate)
        )
        conditional_pmf += (rate_shares[batch, None] * binomial_pmfs).sum(axis=0)

    share_by_views = np.bincount(views, view_shares, max_views + 1)
    mixture_pmf = share_by_views[max_views] * conditional_pmf
    for view_count in range(max_views, 0, -1):
        removed_like_probs = conditional_pmf * likes[: view_count + 1] / view_count
        conditional_pmf = (conditional_pmf - removed_like_probs)[
            :-1
        ] + removed_like_probs[1:]
        mixture_pmf[:view_count] += share_by_views[view_count - 1] * conditional_pmf
    return mixture_pmf


class _Audience:
    """Sampler for a user segment, given weighted ascending ``views`` and one block's rates."""

    def __init__(
        self,
        views: np.ndarray,
        users: np.ndarray,
        rates: Arrays,
        expected_members: float,
    ):
        self.rates = rates["ctr"]
        self.rate_shares = rates["users"] / rates["users"].sum()
        shares = users / users.sum()
        # Choose the views cutoff that minimizes PMF table cost plus individual sampling cost.
        table_cost = np.concatenate([[0], views[views <= _MAX_TABLE_LIKES]])
        tail_shares = 1 - np.concatenate([[0], np.cumsum(shares)])[: len(table_cost)]
        cutoff = int(
            np.argmin(table_cost + _MEMBER_COST * expected_members * tail_shares)
        )
        likes_pmf = compute_likes_distribution(
            views[:cutoff], shares[:cutoff], self.rates, self.rate_shares
        )
        self.likes = np.flatnonzero(likes_pmf > 0)
        self.heavy_views = views[cutoff:]
        self.heavy_shares = shares[cutoff:]
        probs = np.concatenate([[self.heavy_shares.sum()], likes_pmf[self.likes]])
        self.chances = probs / probs.sum()

    def draw(self, rng: np.random.Generator, member_counts: np.ndarray) -> np.ndarray:
        """Sample the three :data:`SUMS` for each entry in ``member_counts``."""
        counts = rng.multinomial(member_counts, self.chances)
        likes = self.likes.astype(float)
        sums = np.stack(
            [member_counts, *[(counts[:, 1:] * likes**p).sum(axis=1) for p in (1, 2)]]
        )
        end_offsets = np.cumsum(counts[:, 0])
        for start in range(0, end_offsets[-1], _MEMBER_BATCH_SIZE):
            positions = np.arange(
                start, min(start + _MEMBER_BATCH_SIZE, end_offsets[-1])
            )
            replicate = np.searchsorted(end_offsets, positions, side="right")
            shares = self.heavy_shares / self.heavy_shares.sum()
            views = rng.choice(self.heavy_views, len(positions), p=shares)
            rates = rng.choice(self.rates, len(positions), p=self.rate_shares)
            sampled_likes = rng.binomial(views, rates).astype(float)
            for p in (1, 2):
                sums[p] += np.bincount(replicate, sampled_likes**p, len(member_counts))
        return sums


class _Arm:
    """Sampler for an arm's members in one block, stratified into active and inactive members."""

    def __init__(
        self,
        pool: Arrays,
        rates: Arrays,
        min_active_views: int,
        expected_members: float,
    ):
        views = pool["views"]
        shares = pool["users"] / pool["users"].sum()
        is_active = views >= min_active_views
        self.active_share = (
            1.0 if is_active.all() else min(shares[is_active].sum(), 1.0)
        )
        self.active, self.other = (
            (
                _Audience(
                    views[mask],
                    shares[mask],
                    rates,
                    expected_members * shares[mask].sum(),
                )
                if mask.any()
                else None
            )
            for mask in (is_active, ~is_active)
        )

    def draw(self, rng: np.random.Generator, member_counts: np.ndarray) -> np.ndarray:
        """Sample the :data:`SUMS` for all members and for the active subset."""
        zero_sums = np.zeros((len(SUMS), len(member_counts)))
        active_counts = rng.binomial(member_counts, self.active_share)
        active_sums = self.active.draw(rng, active_counts) if self.active else zero_sums
        inactive_sums = (
            self.other.draw(rng, member_counts - active_counts)
            if self.other
            else zero_sums
        )
        return np.stack([active_sums + inactive_sums, active_sums])


def make_arm_sampler(
    control: Arrays,
    treatments: Sequence[Arrays],
    arm_sizes: Sequence[int],
    users_per_block: np.ndarray,
    min_active_views: int,
) -> Sampler:
    """Build a sampler for one block's contribution to both arms, per treatment and arm size.

    ``control`` and ``treatments`` are views pools, and ``arm_sizes`` must be ascending. Every block
    makes the same multinomial draw to allocate an arm's members across blocks, then selects its own
    column. Treatments share the control arm, and each arm extends the next smaller one. This
    preserves the distribution of each pair of arms and makes the estimates easier to compare.
    """
    size_increments = np.diff(arm_sizes, prepend=0)

    def make_block_sampler(rates: Arrays) -> Callable[[Chunk], Iterator[Arrays]]:
        block_shares = users_per_block / users_per_block.sum()
        expected_members = (
            size_increments.mean() * rates["users"].sum() / users_per_block.sum()
        )
        arms = [
            _Arm(pool, rates, min_active_views, expected_members)
            for pool in (control, *treatments)
        ]

        def sample_chunk(chunk: Chunk) -> Iterator[Arrays]:
            shared_rng = chunk.common_stream()
            block_rng = chunk.own_stream()
            sums = np.zeros((len(arms), 2, len(SUMS), chunk.size))
            for size, increment in zip(arm_sizes, size_increments):
                for arm, arm_sums in zip(arms, sums):
                    member_counts = shared_rng.multinomial(
                        increment, block_shares, chunk.size
                    )[:, chunk.block]
                    arm_sums += arm.draw(block_rng, member_counts)
                for treatment, active_only in np.ndindex(len(treatments), 2):
                    treatment_sums, control_sums = sums[[treatment + 1, 0], active_only]
                    yield {
                        "treatment": np.full(chunk.size, treatment, np.int32),
                        "arm_size": np.full(chunk.size, size, np.int64),
                        "active_only": np.full(chunk.size, bool(active_only)),
                        **{
                            f"{name}_a": column
                            for name, column in zip(SUMS, treatment_sums)
                        },
                        **{
                            f"{name}_b": column
                            for name, column in zip(SUMS, control_sums)
                        },
                    }

        return sample_chunk

    return make_block_sampler
