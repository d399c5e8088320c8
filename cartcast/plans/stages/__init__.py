"""The intermediate tables of training and inference, exposed individually for debugging a run.

Each table is built by the same operator that the full job uses for that step.
"""
