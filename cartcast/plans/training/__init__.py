"""Jobs that train and analyse the link classifier."""

__all__ = []
