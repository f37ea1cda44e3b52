"""Business rules and model settings. The defaults describe the co-branded card programme."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from fractions import Fraction

from walletlens.functions.text import slug

# Long-tailed features that are log-transformed before clustering.
LOG_TRANSFORMED_FEATURES = ("recency_days", "frequency", "monetary", "avg_ticket")
CATEGORICAL_FEATURES = ("gender", "membership_type")
OTHER_CATEGORY = "Other"


@dataclass(frozen=True)
class PaymentMethod:
    """A payment method with its own spend share column in the feature table.

    ``users`` is the label for segments that favour the method, and ``drifters`` overrides it when their
    share of wallet is low. A method without ``users`` is excluded from segmentation.
    """

    slug: str
    users: str | None = None
    drifters: str | None = None

    @property
    def column(self) -> str:
        return f"payment_pct_{self.slug}"


# The programme's payment methods, with the segment labels used when they are not the focal method.
DEFAULT_PAYMENT_METHODS = (
    PaymentMethod("abc_bank_credit_card", "ABC Card Users"),
    PaymentMethod("cash_upi", "Cash/UPI Users", "Cash Drifters"),
    PaymentMethod("debit_card", "Debit-First Users"),
    PaymentMethod("other_bank_credit_card", "Cross-Card Users", "Cross-Card Drifters"),
    PaymentMethod("xyz_wallet"),
)


@dataclass(frozen=True)
class ClusteringSettings:
    """Customer clustering parameters. ``sample_size`` only limits the sample used for the silhouette score."""

    candidate_ks: tuple[int, ...] = (4, 5, 6)
    starts: int = 50
    max_iterations: int = 300
    clip_quantiles: tuple[float, float] = (0.005, 0.995)
    sample_size: int = 10_000


@dataclass(frozen=True)
class BoostingSettings:
    """Boosted decline model hyperparameters. Each pass over the data completes ``trees_per_pass`` trees."""

    trees: int = 300
    depth: int = 4
    learning_rate: float = 0.05
    row_fraction: float = 0.85
    column_fraction: float = 0.85
    min_child_weight: float = 3.0
    leaf_penalty: float = 1.0
    bins: int = 64
    trees_per_pass: int = 10

    def __post_init__(self) -> None:
        if not (
            1 <= self.depth <= 6 and 2 <= self.bins <= 255 and self.leaf_penalty > 0
        ):
            raise ValueError(
                "Boosting needs a depth from 1 to 6, from 2 to 255 bins and a leaf penalty above 0."
            )


@dataclass(frozen=True)
class Settings:
    """All configurable settings for a run.

    ``payment_methods`` defaults to ``DEFAULT_PAYMENT_METHODS`` plus the focal method, whose segment
    label is the first word of its name followed by "Loyalists".
    """

    focal_method: str = "ABC Bank Credit Card"
    fiscal_start_month: int = 8
    trend_threshold: float = 0.05
    named_categories: tuple[str, ...] = ("Grocery", "Electronics")
    payment_methods: tuple[PaymentMethod, ...] = ()
    holdout: Fraction = Fraction(1, 5)
    seed: int = 42
    clustering: ClusteringSettings = ClusteringSettings()
    boosting: BoostingSettings = BoostingSettings()

    def __post_init__(self) -> None:
        if not self.payment_methods:
            focal = PaymentMethod(
                slug(self.focal_method),
                f"{self.focal_method.strip().partition(' ')[0]} Loyalists",
            )
            methods_by_slug = {
                method.slug: method for method in (*DEFAULT_PAYMENT_METHODS, focal)
            }
            object.__setattr__(self, "payment_methods", tuple(methods_by_slug.values()))

    def with_methods(self, labels: Iterable[str]) -> Settings:
        """Return a copy with share columns for only the given payment labels and the focal method."""
        labels_by_slug = {
            slug(label): label.strip()
            for label in sorted({*labels, self.focal_method}, reverse=True)
        }
        existing_methods = {
            method.slug: method
            for method in self.payment_methods
            if method.slug in labels_by_slug
        }
        new_methods = (
            PaymentMethod(name, f"{label} Users")
            for name, label in sorted(labels_by_slug.items())
            if name not in existing_methods
        )
        return replace(self, payment_methods=(*existing_methods.values(), *new_methods))

    @property
    def category_columns(self) -> dict[str, str]:
        """Mapping from category group to its spend share column name."""
        return {
            group: f"{slug(group)}_pct"
            for group in (*self.named_categories, OTHER_CATEGORY)
        }

    @property
    def clustering_features(self) -> list[str]:
        payment_columns = [
            method.column for method in self.payment_methods if method.users
        ]
        return [
            *LOG_TRANSFORMED_FEATURES,
            "tenure_days",
            *self.category_columns.values(),
            *payment_columns,
            "sow_lifetime",
        ]

    @property
    def numeric_features(self) -> list[str]:
        """Numeric feature columns used by the decline models."""
        account_columns = ["age", "credit_card_limit", "credit_card_apr", "tenure_days"]
        payment_columns = [method.column for method in self.payment_methods]
        return [
            *account_columns,
            *LOG_TRANSFORMED_FEATURES,
            *self.category_columns.values(),
            *payment_columns,
            "sow_lifetime",
        ]


DEFAULT_SETTINGS = Settings()
