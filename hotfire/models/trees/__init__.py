"""Random forests and gradient-boosted trees trained on binned features.

MLlib's boosting supports neither leaf regularisation nor best-first growth with a leaf limit, and its random forest
holds every node of every tree in one process. This package therefore implements its own split finding, and uses Spark
to aggregate histograms and group rows.
"""
