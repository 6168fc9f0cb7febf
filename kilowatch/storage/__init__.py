"""Storage for results and intermediate data that tolerates executor loss and job reruns."""
