from tests.support.fixtures import awkward_dir, data_dir, empty_dir, sample_dir, spark

__all__ = ["awkward_dir", "data_dir", "empty_dir", "sample_dir", "spark"]
