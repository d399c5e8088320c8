"""The link classifier: feature encoding, MLlib training, model persistence and full-catalogue scoring."""
