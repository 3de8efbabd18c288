"""Sessions, the cluster's shared folder and concurrent job submission."""
