"""DataFrame-to-DataFrame building blocks of the star-schema job and its reports."""
