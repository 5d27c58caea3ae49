"""Named jobs that read a folder of input tables and compose the operators."""
