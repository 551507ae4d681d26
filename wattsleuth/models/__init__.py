"""Tree ensembles: training, storage, scoring and explanation."""
