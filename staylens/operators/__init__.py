"""DataFrame-to-DataFrame operators: ``market``, ``people``, ``availability``,
``spatial``, ``nearest``, ``keywords``, ``recommend``, ``quality``,
``scrapes``, ``duplicates``, ``pricing``, ``tiles``, ``groups`` and ``skew``."""
