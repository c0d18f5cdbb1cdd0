"""Reusable DataFrame-to-DataFrame operators.

``snapshots``    latest version per key, change-feed application
``joins``        self, parent, edge-endpoint, natural and non-equi joins
``quantifiers``  ALL / ANY / NOT IN and "all of / only / none of" questions
``aggregates``   groups against the mean, groups and rows at an extreme
``ranking``      top-k, pages, ties, distributed row positions
``changes``      insert / update / delete as next snapshots
``constraints``  key, not-null, check and foreign-key validation
``rules``        admission rules, counter deltas, exactly-one lookups
``reports``      ordered text reports and master-detail listings
"""
