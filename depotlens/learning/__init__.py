"""Models trained on the archive. Each job scores rows outside its training set."""
