"""Text corpus preparation for language model training: filtering, deduplication, archiving and tokenization.

The rest of the library does not depend on this package.
"""

from playtrail.session import register_pickle_by_value

register_pickle_by_value(__name__)
