"""End-to-end jobs: each reads its inputs, runs its steps in order and writes its results to an output folder."""
