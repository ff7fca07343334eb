"""tallyspark: Spark jobs and reports for three record systems.

* academic records: students with field of study, education level and study form;
* retail tills: products, receipts, sale lines and cart events;
* staff stress questionnaires: roster, questions, attempts and answer clicks.

Every report is a plain ``DataFrame -> DataFrame`` function in ``tallyspark.operators``;
``tallyspark.plans`` wires them to stored tables and writes results, and
``tallyspark.streaming`` keeps some of them current over arriving records.
"""

__version__ = "0.2.0"
