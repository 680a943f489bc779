"""Storage jobs for the SAN fabric, block-storage arrays and object stores."""
