"""Decision trees and random forests over sparse features.

MLlib's trees store a bin for every feature of every row, which for a vocabulary of 10,000 terms is hundreds
of times the size of the data. They are also limited to depth 30 and have no `min_samples_split` setting. These trees
are grown the same way, level by level from histograms aggregated by Spark (Panda et al., "PLANET", 2009), but they
read only non-zero entries, refine their bins until every split is optimal, and share each scan across many
trees of a cross-validation grid.
"""

from moodmill.models.trees.forest import Forest, cross_validate_forests, fit_forest

__all__ = ["Forest", "cross_validate_forests", "fit_forest"]
