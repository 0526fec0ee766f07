"""End-to-end jobs over a folder of Parquet tables, each a function ``(spark, folder) -> DataFrame``.

* ``preparation`` - split, profiles, levels, encodings, signatures, bins;
* ``training``    - boosted trees and multinomial logits, sweeps and training runs;
* ``scoring``     - scoring with stored models, held-out metrics, baseline appends, intake;
* ``monitoring``  - metrics per model version over the scored baseline;
* ``registry``    - the run log and the model registry;
* ``tables``      - scans, overwrites, appends and the training-table load.
"""
