"""DataFrame-to-DataFrame operators for conforming, reconciling and auditing."""
